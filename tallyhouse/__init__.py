"""tallyhouse: incremental warehouse loading and analytics on Apache Spark.

The package turns a time-windowed, ledger-driven warehouse load into Spark
DataFrame plans:

* ``functions``  - column expressions (strict number/date parsing, text cleaning, JSON)
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning steps, checks,
  upsert/merge, surrogate keys, slowly changing dimensions, data quality, aggregates)
* ``sources``    - readers and writers (Parquet tables, CSV staging, file formats, JDBC)
* ``plans``      - the load jobs (run ledger, load windows, incremental loads, backfills,
  warehouse facts and reports) as functions of ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the load and its aggregates
"""

from tallyhouse.errors import ConfigError, DataValidationError, SchemaMismatchError

__all__ = ["ConfigError", "DataValidationError", "SchemaMismatchError"]
