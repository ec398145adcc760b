"""touchline: batch and streaming analysis of football match data on Spark.

The package turns historical results into per-team and per-host views,
flattens fixture-list responses into a catalog, cleans cumulative per-minute
match statistics and converts them to per-minute changes, keeps live windowed
totals for any number of matches, and appends finished results arriving on a
stream to the master dataset.

Every job is a DataFrame plan: Catalyst prunes columns and pushes filters to
the Parquet scan, aggregates are partial before each shuffle, and the only
Python that runs on executors is the vectorised state function of the live
streaming jobs.
"""

__version__ = "0.1.0"
