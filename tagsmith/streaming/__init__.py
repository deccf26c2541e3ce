"""The jobs as checkpointed Structured Streaming queries.

Each ``start_*`` function takes a topic stream (``sources.topics``) and an
output folder, and returns the running ``StreamingQuery``. Checkpoints go
under the session's ``spark.checkpoint.dir`` unless a location is given, so a
restart resumes from the last committed offsets; file sinks are exactly-once.
"""
