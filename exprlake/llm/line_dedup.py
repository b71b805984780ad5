"""Reversible line-level deduplication across documents, with an incrementally updatable index.

A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Keys are stored
as SHA-256 digests truncated to 128 bits.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.arrays import owners
from exprlake.functions.numbers import coalesce_zero
from exprlake.llm.cuckoo import ShardedFilter
from exprlake.llm.expressions import let
from exprlake.llm.words import (
    with_small_arrow_batches,
    sanitize_text,
    rebatch_by_text_size,
)
from exprlake.session import write_with_metrics, write_through
from exprlake.skew import LookupTable, sum_by_key
from exprlake.storage import escape_glob

_KEY_BYTES = 16


@dataclass(frozen=True)
class LineRule:
    """Thresholds for treating a line as repeated.

    Its key must have at least ``min_chars`` code points and occur in at least ``min_documents``
    documents.
    """

    min_chars: int = 20
    min_documents: int = 3


def _row_identity() -> list[Column]:
    """Return the columns that distinguish rows, even if they share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Materialize a narrow table of each line's ``position`` and ``key``, skipping short lines."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            line_indices = np.flatnonzero(np.asarray(pc.utf8_length(keys)) >= min_chars)
            keys = (
                keys.take(line_indices)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            digests = pa.array(
                [hashlib.sha256(k).digest()[:_KEY_BYTES] for k in keys], pa.binary()
            )
            row_indices = owners(lines)[line_indices]
            position = pa.array(
                line_indices - np.asarray(lines.offsets)[row_indices], pa.int32()
            )
            rows = batch.drop_columns("text").take(row_indices)
            yield rows.append_column("position", position).append_column("key", digests)

    texts = docs.select(*_row_identity(), sanitize_text().alias("text"))
    schema = "doc_id long, text_hash long, position int, key binary"
    return write_through(with_small_arrow_batches(texts).mapInArrow(hash_lines, schema))


def _distinct_references(lines: DataFrame) -> DataFrame:
    return lines.select("key", "doc_id").distinct()


def _count_references(references: DataFrame) -> DataFrame:
    aggregates = (F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
    return write_through(references.groupBy("key").agg(*aggregates))


def _remove_lines(text: Column, positions: Column) -> Column:
    """Return the text without the lines at ``positions``, its original line count, and those lines."""

    def build_result(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        removed = F.transform(
            positions, lambda p: F.struct(p.alias("at"), lines[p].alias("line"))
        )
        return F.struct(
            F.array_join(F.transform(kept_positions, lambda p: lines[p]), "\n").alias(
                "text"
            ),
            F.size(lines).cast("long").alias("n_lines"),
            removed.alias("removed"),
        )

    return let(F.split(text, "\n"), build_result)


def restore_lines(
    text: Column | str = "text", removed: Column | str = "removed"
) -> Column:
    """Rebuild the original text from the ``removed`` lines of :meth:`LineIndex.deduplicate`."""

    def merge_lines(lines: Column) -> Column:
        removed_positions = F.transform(removed, lambda entry: entry.at)
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), removed_positions
        )
        kept_lines = F.transform(
            kept_positions, lambda p, i: F.struct(p.alias("at"), lines[i].alias("line"))
        )
        return F.array_join(F.sort_array(F.concat(kept_lines, removed))["line"], "\n")

    return let(F.split(text, "\n"), merge_lines)


@dataclass(frozen=True)
class LineIndex:
    """Inverted index from lines to documents. Updates return a new index and leave this one valid.

    ``references`` has one row per ``key`` and ``doc_id``. ``counts`` has each key's ``n_documents``
    and its ``keeper``, the largest of their ids. ``repeated`` is a filter of the keys that meet the
    rule's ``min_documents``, which lets all other lines skip the join with ``counts``.

    Rows with the same ``doc_id`` count as one document, as do all rows with a null ``doc_id``.
    """

    rule: LineRule
    references: DataFrame
    counts: DataFrame
    repeated: ShardedFilter

    @classmethod
    def of(cls, docs: DataFrame, rule: LineRule = LineRule()) -> Self:
        """Index a corpus."""
        return cls._of_lines(_extract_line_keys(docs, rule.min_chars), rule)

    @classmethod
    def _of_lines(cls, lines: DataFrame, rule: LineRule) -> Self:
        counts = _count_references(_distinct_references(lines))
        repeated = ShardedFilter.of(
            counts.where(F.col("n_documents") >= rule.min_documents)
        )
        return cls(rule, _distinct_references(lines), counts, repeated)

    def insert(self, docs: DataFrame) -> Self:
        """Upsert documents by ``doc_id``, replacing any earlier version."""
        return self._replace(
            docs, _distinct_references(_extract_line_keys(docs, self.rule.min_chars))
        )

    def delete(self, docs: DataFrame) -> Self:
        """Delete documents by ``doc_id``, as if they had never been indexed."""
        return self._replace(docs, self.references.limit(0))

    def _only_repeated(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("n_documents") >= self.rule.min_documents)

    def _replace(self, docs: DataFrame, new_references: DataFrame) -> Self:
        """Replace these documents' references, recounting only their old and new keys."""
        doc_key = F.array(F.col("doc_id").cast("long")).alias("document")
        ids = LookupTable.of_keys(docs.select(doc_key), ["document"])
        removed, retained = (
            ids.join(self.references.select("*", doc_key), how, ["key"]).select(
                "key", "doc_id"
            )
            for how in ("left_semi", "left_anti")
        )
        references = retained.unionByName(new_references)
        affected_keys = LookupTable.of_keys(
            removed.unionByName(new_references), ["key"]
        )
        new_counts = _count_references(affected_keys.pick(references, "doc_id"))
        counts = affected_keys.join(self.counts, "left_anti").unionByName(new_counts)

        signed_counts = ((new_counts, 1), (affected_keys.pick(self.counts), -1))
        deltas = (
            self._only_repeated(df).select("key", F.lit(sign).alias("change"))
            for df, sign in signed_counts
        )
        changes = sum_by_key(["key"], *deltas).where("change != 0")
        changes, metrics = write_with_metrics(
            write_through, changes, growth=coalesce_zero(F.sum("change"))
        )
        if self.repeated.has_room_for(metrics["growth"]):
            repeated = self.repeated.changed(changes)
        else:
            repeated = ShardedFilter.of(self._only_repeated(counts))
        return type(self)(self.rule, references, counts, repeated)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Reloading it truncates the lineage of past updates."""
        filter_params = {
            name: getattr(self.repeated, name) for name in ("shards", "buckets", "size")
        }
        settings = asdict(self.rule) | filter_params
        columns = (F.lit(value).alias(name) for name, value in settings.items())
        tables = {
            "references": self.references,
            "counts": self.counts,
            "filters": self.repeated.table,
            "settings": self.counts.sparkSession.range(1, numPartitions=1).select(
                *columns
            ),
        }
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}", compression="zstd")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read an index that :meth:`save` has finished writing."""
        settings, references, counts, filters = (
            spark.read.parquet(f"{escape_glob(path)}/{name}")
            for name in ("settings", "references", "counts", "filters")
        )
        config = settings.first()
        repeated = ShardedFilter(filters, config.shards, config.buckets, config.size)
        return cls(
            LineRule(config.min_chars, config.min_documents),
            references,
            counts,
            repeated,
        )

    def _with_positions(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with the ``positions`` of the lines to remove."""
        keepers = LookupTable(
            self._only_repeated(self.counts).select("key", "keeper"), ["key"]
        )
        repeated_lines = keepers.join(self.repeated.screen(lines))
        removals = (
            repeated_lines.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.array("doc_id", "text_hash").alias("identity"))
            .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        )
        rows = docs.select(
            F.struct("*").alias("row"), F.array(*_row_identity()).alias("identity")
        )
        joined = LookupTable(removals, ["identity"]).join(rows, "left")
        return joined.select(
            "row", F.coalesce("positions", F.array()).alias("positions")
        )

    def _deduplicate(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        rows = self._with_positions(docs.select("doc_id", "text"), lines)
        result = _remove_lines(sanitize_text("row.text"), F.col("positions"))
        return rows.select("row.doc_id", F.inline(F.array(result)))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove each repeated line from every given document except its ``keeper``.

        Returns ``doc_id``, the remaining ``text``, the original ``n_lines``, and the ``removed``
        lines with their positions, from which :func:`restore_lines` rebuilds the original.
        """
        return self._deduplicate(docs, _extract_line_keys(docs, self.rule.min_chars))


def deduplicate_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Index a corpus and apply :meth:`LineIndex.deduplicate` to all of it.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    lines = _extract_line_keys(docs, rule.min_chars)
    return LineIndex._of_lines(lines, rule)._deduplicate(docs, lines)


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Like :func:`deduplicate_lines`, but preserve the input schema and null texts."""
    lines = _extract_line_keys(docs, rule.min_chars)
    rows = LineIndex._of_lines(lines, rule)._with_positions(docs, lines)
    deduplicated_text = _remove_lines(sanitize_text("row.text"), F.col("positions"))[
        "text"
    ]
    text = F.when(F.size("positions") > 0, deduplicated_text).otherwise(
        F.col("row.text")
    )
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
