"""Operations analytics for weighed truck loads, built on Apache Spark.

Records from a paginated API are ingested into a raw log (bronze), parsed into typed tables (silver)
and aggregated into KPI marts (gold), which feed alerts, reports and dashboards.
"""

__version__ = "0.1.0"
