"""clinarc: clinical-records analytics on Apache Spark.

Lands CSV exports of electronic medical records as partitioned all-text
Parquet, types and validates them, keeps the newest version of every record
as delivery batches arrive, and builds a star schema of dimensions, facts
and aggregate marts.  Every step is a DataFrame function, so Catalyst plans
the whole chain and the work scales with the cluster.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
