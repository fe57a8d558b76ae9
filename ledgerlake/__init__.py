"""ledgerlake: company financial statements on Spark.

Raw provider fetches are assembled into JSON snapshots (bronze), the snapshots
are flattened into long facts, the newest value of every figure is kept, and
one graded row per company and reporting period is produced (silver).  Price
bars, profiles and the ingestion log feed a set of analytical reports.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune, push down and pipeline the whole chain.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
