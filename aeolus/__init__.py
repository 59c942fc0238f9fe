"""aeolus: weather observation and forecast analytics on Apache Spark.

Every job is a DataFrame -> DataFrame function over all locations at once,
with ``location_id`` as a grouping key and the clock passed explicitly as
``as_of``.  Sub-packages:

* ``sources``   -- bronze payload scans and parsers, grid decoding, stream codecs
* ``functions`` -- reusable column expressions (time parsing, units, wind, ...)
* ``operators`` -- relational building blocks (latest-per-key, features, scoring,
                   alerting, models, upserts)
* ``plans``     -- composed jobs (ingest, grid and point-model cycles, retraining)
                   and the ``(spark, root)`` entry points that read a table folder
* ``streaming`` -- Structured Streaming versions of ingest and alerting
"""

__version__ = "0.1.0"
