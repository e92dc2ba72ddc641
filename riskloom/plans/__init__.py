"""Named jobs: each takes ``(spark, base)`` and returns a DataFrame over the tables in ``base``."""
