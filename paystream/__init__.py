"""paystream: per-bank payment metrics, failure rates and alerts on Spark.

Raw JSON payment records are decoded leniently, aggregated per bank over
event-time tumbling windows, and turned into metrics rows, debug rates and
alert messages, by the same DataFrame transforms in batch and in Structured
Streaming.
"""
