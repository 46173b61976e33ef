"""encore: store analytics on Spark.

Sales rankings, market share, basket affinity, retention, cohorts and data
quality for a digital music store (customers, invoices, catalogue), written as
composable DataFrame functions so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
