"""Structured Streaming versions of the job: lines arrive file by file and state is kept."""
