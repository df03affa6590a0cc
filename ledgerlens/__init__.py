"""ledgerlens: customer analytics over an invoice-line log, built on Spark.

The library turns a raw invoice-line log into an audited clean log, a
customer table, RFM scores and segments, cohort retention, revenue
concentration, customer value projections, revenue-at-risk lists and
K-Means diagnostics.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst prunes, pushes
down and plans the work; only small, provably bounded tables (split
points, per-bucket counts, one-row scalars, centroids) reach the driver.
"""

__version__ = "0.1.0"
