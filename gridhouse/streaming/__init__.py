"""Checkpointed incremental ingest over landed files (Structured Streaming).

Each stream reads new files of a landing folder, runs the same stateless
operators as the batch jobs on every micro-batch, and writes each output
partitioned by the micro-batch id with dynamic partition overwrite: a
replayed micro-batch rewrites exactly its own partitions, and a restart
resumes from the checkpoint, so no row is lost or stored twice.
"""
