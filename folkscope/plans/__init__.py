"""End-to-end jobs and reports composed from sources, operators and sinks.

Each takes a Spark session and ``source``, the directory of input tables, and returns its main result. Jobs that
write datasets also accept ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""

from datetime import date

# Ages are computed as of a fixed date so that reports are reproducible. Pass ``as_of`` to override it.
DEFAULT_AS_OF = date(2024, 6, 15)
