"""Structured Streaming forms of the jobs: checkpointed, restartable, exactly-once into file sinks."""
