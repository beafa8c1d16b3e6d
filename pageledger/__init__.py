"""Campaign revenue and share counts for a publisher's pages, on Spark.

The main table has one row per *page-day*, keyed by URL and date, with its tags,
impressions, revenue map and counters.
"""

__version__ = "0.1.0"
