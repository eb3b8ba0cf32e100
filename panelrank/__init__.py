"""panelrank: stock ranking on Spark from panels of prices and company fundamentals.

The library is a set of lazy ``DataFrame -> DataFrame`` operators and a few jobs
built from them:

* ``sources``    -- reading the vendor feed, the saved panel, CSV exports and watchlists,
  turning NaN and infinities into NULL at the edge.
* ``functions``  -- column expressions (ticker rewriting, factor formulas, missing-value rules).
* ``operators``  -- panel cleaning, per-security time-series steps, cross-sectional
  statistics, feed reshaping, sampling, models, metrics and diagnostics.
* ``plans``      -- the end-to-end jobs: gather and clean history, build training tables,
  train and evaluate models, bootstrap them, build and score a snapshot.
* ``streaming``  -- incremental maintenance of the latest feed values.
"""

__version__ = "0.1.0"
