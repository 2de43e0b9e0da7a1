"""wikipulse: wiki traffic and edit-activity analytics on Apache Spark.

Batch side: land hourly pageview dumps, load them into a date-partitioned
Parquet fact table, and run quality checks and traffic roll-ups over it.
Streaming side: decode the recent-change feed, relay it to a topic, capture
edit events into an NDJSON log and keep edit rankings and counts up to date.

Every job is a DataFrame / Spark SQL / Structured Streaming plan; paths,
dates and broker settings are arguments.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "session"]
