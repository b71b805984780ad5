"""Parquet and JSON tables with atomic multi-table commits.

Each batch is written to new ``<table>/batch=<id>`` folders and becomes visible when the empty
marker file ``_commits/<number>/<id>`` is created. Nothing is overwritten or deleted, so a job that
fails at any point leaves the previous snapshot readable. Concurrency control is optimistic: if two
writers start from the same snapshot, only the first to commit succeeds.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exprlake.functions.json_text import JSON_WRITE_OPTIONS
from exprlake.session import (
    checkpoint,
    run_concurrently,
    execute,
    write_with_metrics,
    default_task_count,
)
from exprlake.skew import LookupTable
from exprlake.storage import claim_folder, escape_glob, glob_paths

_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}, "json": JSON_WRITE_OPTIONS}
_COMPACTED = "compacted"

ROWS_PER_SORT = 2_000_000


def _batch_number(batch: str) -> int:
    return int(batch.split("-")[0])


def _bucket_count(batch: str) -> int:
    return int(batch.split("-")[1])


def _salt_columns(rows: DataFrame) -> list[str]:
    """Return the columns used to salt a hot key across multiple tasks."""
    return [name for name, dtype in rows.dtypes if dtype in ("string", "bigint")]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and merge semantics.

    - Without a ``key``, the table is append-only.
    - With a ``key``, writes are upserts: a batch replaces all earlier rows for its keys.
    - With an ``owner`` (parent table) too, rows stay current as long as the parent row with the
      same ``key`` and batch does. For example, replacing a run also replaces its facts.

    A ``bucketed`` table has a subfolder per hash bucket of its first key column, so that lookups
    can prune buckets. Child tables of a bucketed owner must also be bucketed.
    """

    schema: str
    key: tuple[str, ...] = ()
    owner: str | None = None
    format: str = "parquet"
    bucketed: bool = False

    def bucket(self, batch: str) -> Column:
        """Return a row's hash bucket, using the bucket count encoded in the batch ID."""
        return (
            F.pmod(F.xxhash64(self.key[0]), _bucket_count(batch))
            .cast("int")
            .alias("bucket")
        )


class TablePart(NamedTuple):
    """The partition one batch wrote for one bucket, or for an entire unbucketed table."""

    batch: str
    bucket: int | None
    path: str


class TableStats(NamedTuple):
    """Row counts per key (in a ``rows`` column) and the ``spread`` columns that salt large buckets."""

    counts: DataFrame
    spread: Sequence[str]


def _repartition_for_write(
    rows: DataFrame, table: TableSpec, batch: str, stats: TableStats
) -> DataFrame:
    """Repartition so that each bucket gets one task per ``ROWS_PER_SORT`` rows.

    Spark would size the tasks by compressed bytes, which are a poor estimate of sort memory.
    """
    bucket_sizes = dict(stats.counts.groupBy(table.bucket(batch)).sum("rows").collect())
    task_counts = [
        ceil(bucket_sizes.get(n, 0) / ROWS_PER_SORT) or 1
        for n in range(_bucket_count(batch))
    ]
    *offsets, num_partitions = accumulate(task_counts, initial=0)
    offset, task_count = (
        F.lit(values)[F.col("bucket")] for values in (offsets, task_counts)
    )
    return rows.repartitionById(
        num_partitions, offset + F.pmod(F.hash(*stats.spread), task_count)
    )


@dataclass(frozen=True)
class TableSet:
    """A set of tables defined by ``layout`` and stored under ``folder``.

    The first batch fixes the number of buckets: ``spark.exprlake.buckets`` if set, otherwise the
    default task count.
    """

    spark: SparkSession
    folder: str
    layout: Mapping[str, TableSpec]

    def commits(self) -> list[str]:
        """Return the IDs of all committed batches, oldest first."""
        markers = glob_paths(self.spark, f"{self.folder}/_commits", "[0-9]*/[0-9]*")
        return [marker.partition("/")[2] for marker in markers]

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return any(commit.endswith(f"-{label}") for commit in self.commits())

    def begin(self, label: str = "write") -> "Batch":
        """Start a batch. Its writes are invisible to readers until it is committed."""
        if commits := self.commits():
            batch_number = _batch_number(commits[-1]) + 1
            num_buckets = _bucket_count(commits[-1])
        else:
            configured_buckets = self.spark.conf.get("spark.exprlake.buckets", None)
            batch_number = 0
            num_buckets = int(configured_buckets or default_task_count(self.spark))
        return Batch(
            self, f"{batch_number:09d}-{num_buckets}-{uuid.uuid4().hex[:12]}-{label}"
        )

    def publish(self, label: str = "write", **tables: DataFrame) -> "Batch":
        """Write and commit a batch in one step."""
        batch = self.begin(label)
        batch.write(**tables)
        batch.commit()
        return batch

    def read(self, name: str, among: LookupTable | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to the keys in ``among``."""
        return self.read_together(name, among=among)[0]

    def read_together(
        self, *names: str, among: LookupTable | None = None, exactly: bool = True
    ) -> list[DataFrame]:
        """Like :meth:`read`, but read several tables from the same snapshot.

        If ``exactly`` is false, the results may include keys that are not in ``among``, which the
        caller must filter out.
        """
        commits, buckets = self.commits(), None
        specs = (self.layout[name] for name in names)
        prunable = [t for t in specs if among and t.bucketed and t.key[0] in among.keys]
        if prunable and commits:
            bucket_ids = F.array_join(
                F.collect_set(prunable[0].bucket(commits[0]).cast("string")), " "
            )
            _, metrics = write_with_metrics(execute, among.table, buckets=bucket_ids)
            buckets = {prunable[0].key[:1]: set(map(int, metrics["buckets"].split()))}
        return self._current(names, commits, buckets, among, exactly)

    def _current(
        self,
        names: Sequence[str],
        commits: list[str],
        buckets: Mapping[tuple, Collection] | None,
        among: LookupTable | None = None,
        exactly: bool = True,
    ) -> list[DataFrame]:
        """Read each table's current rows as of ``commits``.

        Owners are resolved first, so large child tables skip batches that have no current rows.
        """

        def prune_parts(name: str) -> list[TablePart]:
            selected = (buckets or {}).get(self.layout[name].key[:1])
            parts = self._live_parts(name, commits)
            return [
                p
                for p in parts
                if selected is None or p.bucket is None or p.bucket in selected
            ]

        def filter_keys(rows: DataFrame) -> DataFrame:
            return among.pick(rows, *_salt_columns(rows)) if among else rows

        def flag_replaced(name: str, rows: DataFrame) -> DataFrame:
            latest_batch = F.max("batch").over(
                Window.partitionBy(*self.layout[name].key)
            )
            return rows.withColumn("replaced", F.col("batch") < latest_batch)

        @cache
        def resolve_owner(
            name: str, join_keys: tuple[str, ...]
        ) -> tuple[list[str], LookupTable]:
            rows = self.scan(name, prune_parts(name))
            is_owner_key = join_keys == self.layout[name].key
            rows = (
                flag_replaced(name, filter_keys(rows))
                if is_owner_key
                else filter_keys(flag_replaced(name, rows))
            )
            live_batches_agg = F.collect_set(F.when(~F.col("replaced"), F.col("batch")))
            rows, metrics = write_with_metrics(
                checkpoint, rows, batches=F.array_join(live_batches_agg, " ")
            )
            live_batches = metrics["batches"].split()
            stale_rows = rows.where(
                F.col("replaced") & F.col("batch").isin(live_batches)
            )
            return live_batches, LookupTable(
                stale_rows.select(*join_keys, "batch"), [*join_keys, "batch"]
            )

        def read_current(name: str) -> DataFrame:
            table = self.layout[name]
            parts = prune_parts(name)
            if not table.key or len(commits) <= 1:
                rows = self.scan(name, parts)
            elif not table.owner:
                return flag_replaced(name, filter_keys(self.scan(name, parts))).where(
                    "NOT replaced"
                )
            else:
                live_batches, stale_keys = resolve_owner(table.owner, table.key)
                rows = self.scan(
                    name, [part for part in parts if part.batch in live_batches]
                )
                rows = stale_keys.join(rows, "left_anti", _salt_columns(rows))
            return filter_keys(rows) if exactly else rows

        return [
            read_current(name).to(StructType.fromDDL(self.layout[name].schema))
            for name in names
        ]

    def compact(self, min_parts: int = 0) -> None:
        """Rewrite current rows as one batch, so that readers can skip earlier batches.

        With ``min_parts``, compact only the buckets of keyed tables with at least that many parts.
        """
        batch = self.begin(_COMPACTED)
        commits = self.commits()
        compacted = {}
        for parent in (name for name, table in self.layout.items() if not table.owner):
            table_group = [
                name
                for name, table in self.layout.items()
                if parent in (name, table.owner)
            ]
            table = self.layout[parent]
            part_counts = Counter(
                part.bucket for part in self._live_parts(parent, commits)
            )
            eligible_buckets = {
                bucket for bucket, count in part_counts.items() if count >= min_parts
            }
            if eligible_buckets and (table.key or not min_parts):
                buckets = {table.key[:1]: eligible_buckets} if table.bucketed else None
                compacted |= zip(
                    table_group, self._current(table_group, commits, buckets)
                )
        if compacted:
            batch.write(**compacted)
            batch.commit()

    def unused_folders(self) -> list[str]:
        """List the folders of compacted and abandoned batches, which a retention policy may expire."""
        commits = self.commits()
        latest_number = max(map(_batch_number, commits), default=-1)
        live_parts = {
            name: set(self._live_parts(name, commits)) for name in self.layout
        }
        live_batches = {part.batch for parts in live_parts.values() for part in parts}
        return [
            f"{self.folder}/{name}/{part.path}"
            for name in self.layout
            for part in self.parts(name)
            if part not in live_parts[name]
            and _batch_number(part.batch) <= latest_number
        ] + [
            self.commit_folder(batch)
            for batch in commits[:-1]
            if batch not in live_batches
        ]

    def commit_folder(self, batch: str) -> str:
        """Return the commit log folder that a batch must claim in order to commit."""
        return f"{self.folder}/_commits/{_batch_number(batch):09d}"

    def parts(self, name: str, batch: str = "*") -> list[TablePart]:
        """List a table's parts for one batch or all batches, including uncommitted ones."""
        is_bucketed = self.layout[name].bucketed
        pattern = f"batch={batch}/bucket=*" if is_bucketed else f"batch={batch}"

        def parse_part(path: str) -> TablePart:
            values = [segment.partition("=")[2] for segment in path.split("/")]
            return TablePart(values[0], int(values[1]) if is_bucketed else None, path)

        return list(
            map(parse_part, glob_paths(self.spark, f"{self.folder}/{name}", pattern))
        )

    def _live_parts(self, name: str, commits: list[str]) -> list[TablePart]:
        """List each bucket's committed parts, starting from its latest compaction."""
        committed = set(commits)
        parent = self.layout[name].owner or name
        last_compaction = {
            part.bucket: part.batch
            for part in self.parts(parent, f"*-{_COMPACTED}")
            if part.batch in committed
        }
        parts = (part for part in self.parts(name) if part.batch in committed)
        return [
            part
            for part in parts
            if part.batch
            >= last_compaction.get(part.bucket, last_compaction.get(None, ""))
        ]

    def scan(self, name: str, parts: Sequence[TablePart]) -> DataFrame:
        """Read all rows in the given parts of a table, including the ``batch`` column."""
        table = self.layout[name]
        root = f"{self.folder}/{name}"
        schema = f"{table.schema}, batch string"
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{escape_glob(root)}/{part.path}" for part in parts]
        return self.spark.read.load(paths, table.format, schema, basePath=root).drop(
            "bucket"
        )


@dataclass(frozen=True)
class Batch:
    """A single write transaction on a :class:`TableSet`."""

    tables: TableSet
    id: str

    def write(
        self,
        presorted: Collection[str] = (),
        volumes: Mapping[str, TableStats] | None = None,
        **tables: DataFrame,
    ) -> None:
        """Write each table, matching columns by name and sorting by key to enable data skipping.

        ``presorted`` lists unbucketed tables that are already sorted by key within partitions.
        ``volumes`` provides statistics for large bucketed tables, to bound each task's sort size.
        """

        def write_table(name: str) -> None:
            table = self.tables.layout[name]
            rows = tables[name].to(StructType.fromDDL(table.schema))
            partition_cols = []
            if table.bucketed:
                rows = rows.select("*", table.bucket(self.id))
                partition_cols = ["bucket"]
                if volumes and name in volumes:
                    rows = _repartition_for_write(rows, table, self.id, volumes[name])
                else:
                    # Unlike a repartition, a rebalance lets AQE split a skewed bucket across tasks.
                    rows = rows.hint("rebalance", "bucket")
            if table.key and name not in presorted:
                rows = rows.sortWithinPartitions(*partition_cols, *table.key)
            path = f"{self.tables.folder}/{name}/batch={self.id}"
            rows.write.partitionBy(*partition_cols).save(
                path, table.format, **_WRITE_OPTIONS[table.format]
            )

        run_concurrently(self.tables.spark, write_table, tables)

    def read(self, name: str) -> DataFrame:
        """Read the rows this batch wrote to a table, whether or not it has been committed."""
        return self.tables.scan(name, self.tables.parts(name, self.id)).drop("batch")

    def commit(self) -> None:
        """Atomically publish all of this batch's writes by claiming its commit number."""
        if not claim_folder(
            self.tables.spark, self.tables.commit_folder(self.id), self.id
        ):
            raise RuntimeError(
                f"Another job changed {self.tables.folder}; run this one again."
            )
