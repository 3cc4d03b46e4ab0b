"""barsignals: weekly RSI trading signals and a signal classifier on Spark.

The library turns landed vendor price bars into a clean daily table, rolls it
up into Monday-to-Sunday weekly bars, computes a smoothed 14-period Relative
Strength Index with BUY / SELL / NEUTRAL signals, derives rolling features and
trains, evaluates and applies a random-forest classifier over them.

Layout:

* ``sources``   - readers for the landed tables and vendor payloads.
* ``functions`` - column expressions (ticker and date normalisation, rounding,
  signal thresholds, JSON payload fields).
* ``operators`` - DataFrame -> DataFrame building blocks (validation, latest
  row per key, weekly resampling, RSI, features, merges, top-k, ML steps).
* ``plans``     - one function per query, ``(spark, data_dir, ...) -> DataFrame``.
* ``jobs``      - the scheduled jobs that write tables (ingest, weekly RSI,
  training, prediction) into a :class:`barsignals.jobs.store.Store`.
* ``streaming`` - Structured Streaming forms of ingest and the weekly roll-up.
"""

__version__ = "0.1.0"
