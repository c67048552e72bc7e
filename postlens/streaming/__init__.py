"""The collector and live reports on Structured Streaming.

Every query here checkpoints under a folder the caller names (normally below
the session's ``spark.checkpoint.dir``) and writes through exactly-once or
idempotent sinks, so a stop and restart at any point gives the same final
tables, with no line lost or stored twice.
"""
