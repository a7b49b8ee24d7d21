"""tidemark: change-data-capture analytics for a shop, written as Spark DataFrame jobs.

Raw change records (JSON envelopes from a log-based capture connector) are decoded into versioned
facts and dimensions, resolved to their current state or their state at any past instant, rolled
up into minute, hour and day aggregates, and queried by dashboards and operational reports. The
same transforms run as batch jobs and inside Structured Streaming.
"""

__version__ = "0.1.0"
