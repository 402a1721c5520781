"""outpace: weekly benchmark-outperformance analytics on Spark.

From a raw daily-bar feed, a benchmark index feed and paged index membership
lists, the package resolves current bars, computes per-symbol technical
indicators, samples Fridays, labels next-week outperformance against the
benchmark, screens candidates, fits and calibrates an ensemble of MLlib
classifiers and produces ranked weekly picks and backtests.

Every step is a DataFrame -> DataFrame function or an MLlib estimator, so the
whole flow stays one lazy Spark plan until a table is written.
"""

__version__ = "0.1.0"
