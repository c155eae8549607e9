"""Sensor telemetry and alerting on Spark.

The package turns raw device traffic (entity change notifications, device
measure requests, registry and subscription documents, direct attribute
writes) into clean entity rows, current context state, a history archive,
subscription deliveries and alerts: a room that gets too hot or too cold, a
temperature that rises too fast, a sensor that falls silent.

Layout:

- ``sources``: declared schemas and readers for the landed tables, and the
  parsers that turn JSON documents and measure requests into typed rows.
- ``functions``: column expressions shared by the operators (JSON number
  text, float parsing, UTC time buckets, ordered carry-forward).
- ``operators``: DataFrame-to-DataFrame building blocks (detectors, registry
  joins, routing, context state, monitoring reports).
- ``sinks``: alert logs, the alert outbox, the history archive and other
  idempotent table writers.
- ``plans``: the queries and end-to-end batch jobs, each a function of
  ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the detectors and the
  archive and state feeds.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
