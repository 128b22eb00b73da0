"""Continuous forms of the jobs, on Structured Streaming.

Each job reads landed topic files as they arrive, removes landed copies with
checkpointed state (so a copy is dropped even across micro-batches and
restarts), and writes through ``foreachBatch`` sinks that are idempotent per
batch id.  A run with the same checkpoint folder resumes where it stopped.
"""
