"""Structured Streaming jobs over arriving request logs and text lines.

Counts and first sightings keep no operator state.  Every micro-batch writes a
summary of its own rows under its own folder, so a batch replayed after a
failure replaces its summary, and readers merge all summaries.  The order in
which files arrive makes no difference.  Progress lives in each query's
checkpoint location, so a stopped job resumes where it left off.
"""
