"""Data sources and sinks: landing files, Kafka topics and snapshot-based tables."""
