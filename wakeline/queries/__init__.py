"""Every job and report as a function of ``(spark, data_dir)``, for running on a captured dataset.

``data_dir`` is a directory that ``wakeline.sources.datasets.Dataset`` can read. It is treated as
read-only: jobs write their tables, checkpoints and logs to a new directory under ``spark.checkpoint.dir``
and read the result back from there. Each ``<area>_sql`` module provides equivalent DuckDB SQL
for the ``<area>`` module, which the tests use as a reference.
"""

from datetime import UTC, datetime

# Fixed current time for load timestamps and missing ingestion times, so that results are reproducible.
RUN_TIME = datetime(2026, 4, 6, tzinfo=UTC)
