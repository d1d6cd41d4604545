"""wxrisk: weather-risk analytics on Spark.

The library turns landed forecast responses into per-city hazard flags
(frost, heat, UV, wind), stores them as snapshots and city-keyed JSON
documents, and answers lookups, history, quality and geo questions over
them. Every stage is a DataFrame transformation, so the same code runs on a
laptop session or a large cluster.

Layout:

* ``functions``  -- Column-level building blocks (payload parsing, flags,
  geodesy, text helpers).
* ``operators``  -- DataFrame -> DataFrame transformations.
* ``sources``    -- table readers, the catalog reader and the fetch connector.
* ``plans``      -- runnable jobs of the form ``job(spark, base_dir)`` that
  read the landed tables under ``base_dir`` and compose operators.
* ``streaming``  -- Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
