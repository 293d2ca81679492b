"""tickflow: price-tick analytics on Spark.

Raw JSON quotes become a deduplicated tick table; from it come daily and
hourly statistics, rolling features, recent-history views, Gaussian-process
projections and their backtests, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
