"""roadpulse: vehicle-telemetry analytics on Spark.

Driving events arrive as JSON messages on a topic. roadpulse decodes and
validates them, counts event types per travel (per 5 s interval, running,
expiring after an idle hour, and over sliding minutes), keeps keyed tables of
raw events and counts, and derives alerts, driver profiles and vehicle tracks.
Every job is a DataFrame -> DataFrame function, usable in batch and, where it
makes sense, in Structured Streaming.
"""

__all__ = ["schemas", "session"]
