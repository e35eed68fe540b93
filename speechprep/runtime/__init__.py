"""What all jobs need from the cluster: a session, shared folders, and Python stages of bounded memory."""
