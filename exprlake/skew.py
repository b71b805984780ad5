"""Skew-resistant joins, rankings and medians that stay parallel on hot keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from exprlake.functions.numbers import coalesce_zero
from exprlake.session import checkpoint, write_with_metrics

NUM_SALTS = 8
BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 32
_MAX_FILTER_VALUES = 256


def adaptive_skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, allowing AQE to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. Neither holds for a
    plain join with an aggregation on the same keys. Adding a hash of the keys as an extra join key
    restores both conditions without replicating rows.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        table.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a narrow table, salting a low-cardinality join key such as the run ID.

    Rows are hashed into ``NUM_SALTS`` buckets by the ``spread`` columns, and the table is
    replicated once per salt. As in :func:`adaptive_skew_join`, AQE splits any partitions that are
    still skewed.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread), NUM_SALTS))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value within a row, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce_zero(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        element_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return 24 + coalesce_zero(element_bytes)
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    return F.lit(8)


class LookupTable:
    """A checkpointed table with size statistics, for joining to much larger tables.

    A small table is broadcast to avoid shuffling the large side. The planner can only estimate
    the size of a derived table, and gets the actual size after that shuffle has been written.
    Any additional ``metrics`` are aggregated in the same pass and exposed in ``totals``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        column_bytes = (
            _estimate_bytes(F.col(field.name), field.dataType) for field in table.schema
        )
        total_bytes = coalesce_zero(F.sum(sum(column_bytes, F.lit(_ROW_BYTES))))
        metrics |= {"count": F.count(F.lit(1)), "size": total_bytes}
        self.table, self.totals = write_with_metrics(checkpoint, table, **metrics)
        self.keys, self.count = list(keys), self.totals["count"]
        self.is_empty, self.is_small = (
            self.count == 0,
            self.totals["size"] <= BROADCAST_BYTES,
        )

    @classmethod
    def of_keys(cls, rows: DataFrame, keys: Sequence[str] = ("run_id",)) -> Self:
        """Build a lookup table from the distinct keys in ``rows`` (``run_id`` by default)."""
        return cls(rows.select(*keys).distinct(), keys)

    def join(
        self, rows: DataFrame, how: str = "inner", spread: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``rows`` to this table. For low-cardinality keys, pass salt columns in ``spread``."""
        if self.is_small:
            table = self.table.limit(0) if self.is_empty else F.broadcast(self.table)
            return rows.join(table, self.keys, how)
        if spread:
            return salted_join(rows, self.table.hint("merge"), self.keys, spread, how)
        return adaptive_skew_join(rows, self.table.hint("merge"), self.keys, how)

    def scan_filter(self) -> Column:
        """Return a data-skipping predicate on the first key that all matching rows satisfy."""
        key_values = (
            self.table.select(self.keys[0]).distinct().take(_MAX_FILTER_VALUES + 1)
        )
        if len(key_values) > _MAX_FILTER_VALUES:
            return F.lit(True)
        return F.col(self.keys[0]).isin([value for (value,) in key_values])

    def pick(self, rows: DataFrame, *spread: str) -> DataFrame:
        """Return the rows whose key is in this table, using a left semi join."""
        return self.join(rows, "left_semi", spread).select(*rows.columns)


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, re-aliasing columns to avoid ambiguity if they share lineage."""
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


class TileInput(NamedTuple):
    """Checkpointed rows, their identifying columns, and the fraction of a tile each row uses."""

    rows: DataFrame
    identity: Sequence[str]
    share: Column


def compare_in_tiles(
    key: str,
    left: TileInput,
    right: TileInput,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Split both sides into bounded blocks per ``key`` and apply ``compare_fn`` to each pair.

    Intended for kernels that compare two whole blocks and return only the best matches.
    """
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_if_nonempty(a: pa.Table, b: pa.Table) -> pa.Table:
        return compare_fn(a, b) if len(a) and len(b) else empty_result

    def assign_tiles(side: TileInput, block_col: str, other_col: str) -> DataFrame:
        rows = block_lookup.join(side.rows, spread=side.identity)
        rows = rows.withColumn(block_col, F.pmod(F.xxhash64(*side.identity), block_col))
        return rows.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.col(other_col) - 1))
        )

    sides = {"_left": left, "_right": right}
    tile_fractions = union_by_name(
        *(side.rows.select(key, side.share.alias(name)) for name, side in sides.items())
    )
    block_counts = tile_fractions.groupBy(key).agg(
        *(F.ceil(F.sum(name)).alias(name) for name in sides)
    )
    block_lookup = LookupTable(block_counts.dropna(), [key])
    tiles = cogroup(
        assign_tiles(left, "_left", "_right"),
        assign_tiles(right, "_right", "_left"),
        [key, *sides],
    )
    return tiles.applyInArrow(compare_if_nonempty, schema)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns by key across DataFrames, treating missing values as 0.

    This replaces full outer joins of counts and allows partial aggregation before the shuffle.
    """
    rows = union_by_name(*dfs)
    count_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum(bigint({name})), 0) AS {name}") for name in count_cols)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark pushes limits of up to 1,000 down to each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1).drop("rank")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned and
    numbered per partition, and groups that span partitions are adjusted by their row counts in
    the other partitions. Keys must not be null. With no keys, the whole DataFrame is one group.
    """
    if not keys:
        return with_row_number(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_by
        ).drop("_all")
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)

    group_window = Window.partitionBy(*keys)
    local_count = F.col("count")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .count()
        .withColumns(
            {
                "_before": F.sum(local_count).over(group_window.orderBy("_range"))
                - local_count,
                "_elsewhere": F.sum(local_count).over(group_window) - local_count,
            }
        )
        .where(F.col("_elsewhere") > 0)
        .drop("count")
    )
    local_window = Window.partitionBy(*keys, "_range")
    # Only a partition's first and last groups can span partitions: broadcast at most two rows each.
    return partitioned.join(F.broadcast(offsets), [*keys, "_range"], "left").select(
        *rows.columns,
        (
            coalesce_zero("_before")
            + F.row_number().over(local_window.orderBy(*order_by))
        ).alias("position"),
        (coalesce_zero("_elsewhere") + F.count("*").over(local_window)).alias(
            "group_size"
        ),
    )


def with_offset_values(
    numbered_df: DataFrame, keys: Sequence[str], offset: int, **values: Column
) -> DataFrame:
    """Add ``values`` from the row ``offset`` positions away, as a self-join lag or lead."""
    shifted = numbered_df.select(
        *keys,
        (F.col("position") - offset).alias("position"),
        *(value.alias(name) for name, value in values.items()),
    )
    return numbered_df.join(shifted, [*keys, "position"], "left")


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, for groups of any size."""
    non_null = rows.select(*keys, value).where(F.isnotnull(value))
    is_middle = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    middle_rows = with_row_number(non_null, keys, [value]).where(is_middle)
    return middle_rows.groupBy(*keys).agg(F.avg(value).alias(name))
