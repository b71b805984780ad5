"""Run user-supplied, read-only SQL against the four warehouse tables.

Statements that write or drop are rejected before execution. This guards against mistakes but is
not a security boundary: a query can still call any function and read any path the session can.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from exprlake.sources.tables import Star

_TEMP_VIEW_LOCK = threading.RLock()


class NotAQuery(ValueError):
    """Raised when the SQL text is not a single read-only query."""


@contextmanager
def warehouse_views(star: Star) -> Iterator[SparkSession]:
    """Register the tables as temp views, restoring any views they shadow on exit.

    ``dim_run`` is also registered under the alias ``pipeline_run``.
    """
    spark = star.runs.sparkSession
    tables = star.by_name() | {"pipeline_run": star.runs}
    catalog = spark.catalog
    with _TEMP_VIEW_LOCK:
        shadowed_views = {
            name: spark.table(name)
            for name in tables
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary
        }
        try:
            for name, table in tables.items():
                table.createOrReplaceTempView(name)
            yield spark
        finally:
            for name in tables:
                catalog.dropTempView(name)
            for name, table in shadowed_views.items():
                table.select(*table.columns).createTempView(name)


def read_only_query(
    spark: SparkSession, sql_text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Plan a single query with named ``:parameters``; raise :class:`NotAQuery` otherwise."""
    try:
        # Spark executes commands eagerly, so validate with DESCRIBE QUERY, which only accepts queries.
        spark.sql(f"DESCRIBE QUERY {sql_text}", args=parameters)
    except ParseException as error:
        raise NotAQuery(f"Not a single read-only query: {error.getMessage()}") from None
    return spark.sql(sql_text, args=parameters)


def warehouse_sql(
    star: Star, sql_text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query against ``dim_run``, ``dim_gene``, ``dim_sample`` and ``fact_expression``."""
    with warehouse_views(star) as spark:
        return read_only_query(spark, sql_text, parameters)
