"""Runnable jobs: ``job(spark, base)`` reads the landed tables under ``base``
and returns the result DataFrame (or writes it and returns what it reads back)."""
