"""muckshift: Spark jobs that migrate a legacy construction-waste haulage database
into a multi-tenant warehouse.

The package is organised as

* ``sources``    - declared schemas, table scans (Parquet, JDBC), writers, staging
* ``functions``  - column expressions: datum shift, text, dates, codes, digests
* ``operators``  - reusable DataFrame -> DataFrame steps (latest row per key,
                   keyed upsert, tenant refresh, key assignment, lookups, flags)
* ``plans``      - one table job per migration target, composed from the above
* ``streaming``  - Structured Streaming jobs over the GPS report feed

Every job is a plain function over DataFrames, so Catalyst sees the whole plan.
"""

from muckshift.params import MigrationParams

__all__ = ["MigrationParams"]
