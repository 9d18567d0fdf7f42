"""marketlane: Spark jobs for crypto market feeds.

Decode market and catalog messages from topics, derive per-coin measures,
load them into document collections, plan and project API requests, and
analyse the resulting time series, all as DataFrame operations that scale
with the cluster.
"""

__version__ = "0.1.0"
