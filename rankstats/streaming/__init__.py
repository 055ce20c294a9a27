"""Structured Streaming versions of the ingest, counting and report jobs.

Every job runs as a streaming query with a checkpoint, so a stop and restart resumes from the
recorded progress: aggregate state comes back from the checkpoint and already processed files
are not read again. Stateless outputs go to Spark's file sink, whose commit log makes each
micro-batch land exactly once; aggregates publish a fresh snapshot of their result after every
micro-batch.
"""
