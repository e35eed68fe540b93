"""A small character-level speech recognizer that is trained from scratch, fine-tuned and run on Spark.

It provides an initial baseline for a corpus and an end-to-end path from prepared tables to scores. Larger models
are trained externally on the same tables, and their output is ingested as a predictions table.
"""
