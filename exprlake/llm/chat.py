"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import map_to_rows
from exprlake.llm.chat_template import INSTRUCT, ChatTemplate, Turn
from exprlake.llm.words import sanitize_text
from exprlake.skew import LookupTable

_FORMATTED_SCHEMA = (
    "conv_id long, block long, part int, is_whole boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>, n_turns long, n_escaped long"
)
_PARSED_SCHEMA = (
    "conv_id long, block long, part int, is_whole boolean, formatted_chars long, "
    "turns array<struct<role: string, text: string>>, loss_text string"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repartition_and_sort(
    df: DataFrame, partition_cols: list[str], sort_cols: list[str]
) -> DataFrame:
    return df.repartition(*partition_cols).sortWithinPartitions(
        *map(F.asc_nulls_last, partition_cols + sort_cols)
    )


def _assign_turn_blocks(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split oversized conversations by ``block`` number to spread them across partitions."""
    key = F.struct("conv_id").alias("key")
    counts_df = turns_df.groupBy("conv_id").count()
    oversized = LookupTable(
        counts_df.where(F.col("count") > max_turns).select(key, "count"), ["key"]
    )
    is_whole = F.isnull("count")
    block = F.when(is_whole, 0).otherwise(
        F.call_function("div", "turn", F.lit(max_turns))
    )
    return oversized.join(turns_df.select("*", key), "left", spread=["turn"]).select(
        "conv_id",
        block.alias("block"),
        is_whole.alias("is_whole"),
        "role",
        "text",
        "turn",
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with round-trip validation.

    The output has ``text``, ``loss_spans`` covering the turn bodies of ``loss_roles`` (code point
    offsets, end exclusive), ``n_turns`` and ``n_escaped``. A conversation with at most
    ``max_turns`` turns produces one row, with ``is_whole`` set. A longer one is rendered across
    tasks into multiple rows; concatenate their texts ordered by ``block`` (nulls last) and
    ``part`` to reassemble it.

    Null texts and roles are treated as empty strings. Turns are ordered by ``turn`` (nulls last),
    then by role and text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty
    output.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, block, is_whole), rows in groupby(
            _iter_rows(batches), itemgetter(0, 1, 2)
        ):
            turns = (Turn(role, text) for *_, role, text in rows)
            for part, chunk in enumerate(batched(turns, max_turns)):
                text, body_spans, n_escaped = template.render(chunk)
                loss_spans = [
                    span
                    for turn, span in zip(chunk, body_spans)
                    if turn.role in loss_roles
                ]
                yield conv_id, block, part, is_whole, text, loss_spans, len(
                    chunk
                ), n_escaped

    turns_df = turns_df.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    blocks_df = _assign_turn_blocks(turns_df, max_turns)
    sorted_df = _repartition_and_sort(
        blocks_df, ["conv_id", "block"], ["turn", "role", "text"]
    )
    return map_to_rows(sorted_df.drop("turn"), render_batches, _FORMATTED_SCHEMA)


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse each formatted row into ``turns`` and the unescaped ``loss_text`` of its loss spans."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *metadata, text, spans in _iter_rows(batches):
            loss_segments = (
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            yield *metadata, len(text), template.parse(text), "".join(loss_segments)

    columns = ("conv_id", "block", "part", "is_whole", "text", "loss_spans")
    return map_to_rows(formatted_df.select(*columns), parse_batches, _PARSED_SCHEMA)


def _merge_part_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (conv_id, is_whole), parts in groupby(_iter_rows(batches), itemgetter(0, 1)):
        if is_whole:
            yield from ((conv_id, *digest_fields) for _, _, *digest_fields in parts)
            continue
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for (
            _,
            _,
            part_turns,
            transcript,
            part_loss_chars,
            loss_text,
            part_chars,
        ) in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns += part_turns
            loss_chars += part_loss_chars
            formatted_chars += part_chars
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests for auditing an export.

    Digests are computed from the output of :func:`parse_conversations`. ``turns_sha256`` covers
    each role and text, each followed by a line feed, and ``loss_sha256`` covers the text in the
    loss spans. Only split conversations shuffle their full text, which is hashed incrementally.
    """

    def hash_if_whole(text):
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parts_df = parse_conversations(formatted_df, template).select(
        "conv_id",
        "is_whole",
        F.size("turns").alias("n_turns"),
        hash_if_whole(F.array_join(lines, "")).alias("transcript"),
        F.length("loss_text").alias("loss_chars"),
        hash_if_whole(F.col("loss_text")).alias("loss_text"),
        "formatted_chars",
        "block",
        "part",
    )
    sorted_df = _repartition_and_sort(parts_df, ["conv_id"], ["block", "part"])
    return map_to_rows(
        sorted_df.drop("block", "part"), _merge_part_digests, _DIGEST_SCHEMA
    )
