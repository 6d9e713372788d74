"""stagewise: factory telemetry analytics on Spark.

Turns raw message topics from a production line (process start/end markers and
two kinds of sensor readings) into product-level analytics: markers are paired
into stage intervals, readings are attributed to the intervals that contain
them by equipment and time, and each product gets one summary row with stage
durations, sensor statistics and a disturbance flag.  The same DataFrame
functions run in batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
