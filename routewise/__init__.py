"""routewise: monthly route-popularity analytics on Spark.

Reads monthly taxi trip deliveries, cleans them (modal month, mean-filled
passenger counts, zone names), ranks pick-up -> drop-off routes by trips and
keeps a month-by-month history of rank changes plus a current snapshot.

Layout:
    sources/    readers for trip tables, landed CSV lines, JDBC and manifests
    functions/  column expressions (month arithmetic, cleaning)
    operators/  DataFrame -> DataFrame building blocks (staging, ranking, history, reports)
    plans/      jobs that bind tables and write them (monthly run, backfill, repair)
    streaming/  Structured Streaming ingestion and monitors
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
