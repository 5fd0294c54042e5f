"""rill: clickstream, word-count and change-capture analytics on Spark.

The package is organised by role:

* ``sources``   - readers for files, tables, streams, Kafka and JDBC.
* ``functions`` - column expressions (parsing, formatting, window bounds).
* ``operators`` - DataFrame -> DataFrame building blocks (prefix scans,
  running aggregates, watermarks, windows, word counts, change capture).
* ``sinks``     - writers for text, CSV and JDBC targets.
* ``streaming`` - Structured Streaming versions of the jobs.
* ``plans``     - the end-to-end jobs, each a function of (spark, data_dir).
"""

__all__ = ["session"]
