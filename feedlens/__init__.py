"""Engagement analytics on users and their posts, built on Spark DataFrames.

The library reads the stored ``profiles`` and ``posts`` tables and the landed
``api_pages`` responses of a paged JSON API, and computes leaderboards,
per-user and per-city activity, cohort extracts, consistency checks and
IQR / z-score outlier reports. Every operator is a lazy ``DataFrame ->
DataFrame`` function made of Spark's own expressions, so Catalyst plans the
whole report and nothing passes through the driver.

Layout:

* ``feedlens.functions``  column expressions (guarded ratios, JSON type checks, text keys)
* ``feedlens.operators``  reusable DataFrame operators (versions, activity, ranking,
  quantiles, outliers)
* ``feedlens.sources``    table readers, landed-page decoding, the live paged API source
* ``feedlens.sinks``      delimited-text export
* ``feedlens.plans``      the reports, one function per report, plus jobs over a folder
* ``feedlens.streaming``  the same reports kept current over streamed input
"""

__version__ = "0.1.0"
