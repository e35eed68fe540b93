"""End-to-end batch jobs that read inputs, compose operators, write tables and report skipped records."""
