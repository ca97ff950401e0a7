"""Keyed table updates, change-feed checks and encrypted, versioned secrets on Apache Spark.

Subpackages:

* ``operators`` - keyed updates (patch, fill, replace), hot-key splitting, latest-per-key,
  skew-safe numbering, sketches, row comparison.
* ``sources`` - reading tables and rows; overwrite, append, staged rewrite in place, previews.
* ``functions`` - column expressions: names, type verdicts, encryption, small helpers.
* ``plans`` - ready jobs over the HR tables, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - the quarantine and the key store as Structured Streaming jobs.
"""

__version__ = "0.1.0"
