"""Structured Streaming jobs over the observation topic.

Both jobs read Kafka-shaped records (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``) from the earliest offset -- from a
Kafka topic when the connector is on the classpath, or from a folder of
Parquet files with the same columns -- and keep their progress and state in a
checkpoint, so a stopped or failed query resumes without loss or double
effect.
"""
