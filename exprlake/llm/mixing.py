"""Mix sources to target weights with a cap on repetition, using only built-in functions.

Sampling decisions are stored in a plan with one row per source. A document's number of copies is
derived from that row and its own seeded random draw, which avoids shuffling or sorting the texts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprlake.functions.numbers import coalesce_zero
from exprlake.llm.sampling import hash_uniform
from exprlake.llm.words import WORD_PATTERN, sanitize_text
from exprlake.session import write_through
from exprlake.skew import LookupTable, with_row_number

# Adds a ``weight`` column to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_DOCUMENTS_PER_RANGE = 1024


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the given weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [F.asc_nulls_last("source")])
        index = ((F.col("position") - 1) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns, F.lit(list(map(float, cycle)))[index].alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixtureConfig:
    """A mixture of ``budget`` times the corpus word count, capped at ``max_epochs`` per source."""

    weighting: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and max_epochs must be 1 or more."
            )


def _with_size_and_draw(
    docs: DataFrame, seed: int, *passthrough_cols: Column
) -> DataFrame:
    """Compute each row's ``size``, random ``draw``, and a null-safe join ``key`` for its source."""
    return docs.select(
        *passthrough_cols,
        F.array(F.col("source").cast("string")).alias("key"),
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        hash_uniform(F.lit(seed), "doc_id", "text").alias("draw"),
    )


def _water_fill(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` word count, allocated by water-filling.

    The level is the number of words per unit of weight. Each iteration caps the sources that reach
    their limit at the current level, then raises it by redistributing their excess to the others.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = config.max_epochs * F.col("source_size")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (level * weight >= cap)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            coalesce_zero(F.sum("source_size")),
            F.count_if(is_capped),
            coalesce_zero(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(level * weight, cap.cast("double"))
            )
        level = max(
            level, (config.budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _select_top_up(candidates: Column, shortfall: Column) -> Column:
    """Greedily select candidates that fit into ``shortfall`` words, with their ``taken`` row counts.

    The smallest row that did not fit is added last if that brings the total closer to the target.
    """

    def make_state(shortfall: Column, taken: Column, smallest: Column) -> Column:
        return F.struct(
            shortfall.alias("missing"), taken.alias("taken"), smallest.alias("smallest")
        )

    def merge(acc: Column, doc: Column) -> Column:
        size = doc.size / doc.rows
        n_selected = F.least(
            doc.rows, F.greatest(F.floor(acc.missing / size), F.lit(0))
        )
        skipped = F.when(
            n_selected < doc.rows, F.struct(size.alias("size"), doc.draw.alias("draw"))
        )
        taken = F.array_append(acc.taken, n_selected)
        return make_state(
            acc.missing - n_selected * size, taken, F.least(acc.smallest, skipped)
        )

    def finish(acc: Column) -> Column:
        round_up_draw = F.when(
            acc.smallest["size"] < 2 * acc.missing, acc.smallest.draw
        )

        def with_taken(doc: Column, taken: Column) -> Column:
            return doc.withField(
                "taken", taken + doc.draw.eqNullSafe(round_up_draw).cast("long")
            )

        return F.filter(
            F.zip_with(candidates, acc.taken, with_taken), lambda doc: doc.taken > 0
        )

    null_candidate = F.lit(None).cast("struct<size: double, draw: double>")
    initial_state = make_state(shortfall, F.array().cast("array<long>"), null_candidate)
    return F.aggregate(candidates, initial_state, merge, finish)


def _plan_partial_epoch(sized_docs: DataFrame, sources: LookupTable) -> DataFrame:
    """Compute the draw ``cutoff`` and extra ``top_up`` draws that fill each source's ``rest``.

    Draws are bucketed into ranges, and only the range containing the cutoff is sorted. Duplicate
    rows share a draw; when only some of them fit, ``quotas`` records how many.
    """
    bucketed = sources.join(sized_docs.where("size > 0"), spread=["draw"]).where(
        "rest > 0"
    )
    bucketed = bucketed.withColumn("range", F.floor(F.col("draw") * F.col("ranges")))

    def with_shortfall(rows: DataFrame, order_col: str) -> DataFrame:
        """Compute the words ``missing`` before each ``order_col`` value; keep those that overflow."""
        sums = rows.groupBy("key", "rest", order_col)
        sums = sums.agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        preceding_size = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - F.col("size")
        return sums.withColumn("missing", F.col("rest") - preceding_size).where(
            "missing < size"
        )

    cutoff_ranges = with_shortfall(bucketed, "range").where("missing >= 0")
    cutoff_ranges = cutoff_ranges.select("key", "range", F.col("missing").alias("rest"))
    boundary_docs = LookupTable(cutoff_ranges, ["key", "range"]).join(
        bucketed.drop("rest")
    )
    candidates = F.sort_array(F.collect_list(F.struct("draw", "size", "rows")))
    overflow = with_shortfall(boundary_docs, "draw").groupBy("key")
    overflow = overflow.agg(
        candidates.alias("candidates"), F.max("missing").alias("missing")
    )
    overflow = overflow.withColumn(
        "chosen", _select_top_up(F.col("candidates"), F.col("missing"))
    )
    partly_selected = F.filter("chosen", lambda doc: doc.taken < doc.rows)
    return overflow.select(
        "key",
        F.col("candidates")[0]["draw"].alias("cutoff"),
        F.filter("chosen", lambda doc: doc.taken == doc.rows)["draw"].alias("top_up"),
        F.map_from_arrays(partly_selected["draw"], partly_selected["taken"]).alias(
            "quotas"
        ),
    )


def _build_source_plan(sized_docs: DataFrame, config: MixtureConfig) -> LookupTable:
    aggregates = (F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    totals = sized_docs.groupBy("key").agg(*aggregates)
    totals = write_through(totals.withColumn("source", F.col("key")[0]))
    targets = _water_fill(write_through(config.weighting(totals)), config)
    epochs = coalesce_zero(F.floor(F.try_divide("target", "source_size")))
    n_ranges = F.ceil(F.least(F.col("rows") / _DOCUMENTS_PER_RANGE, F.sqrt("rows")))
    sources = targets.select(
        "key",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (F.col("target") - epochs * F.col("source_size")).alias("rest"),
        n_ranges.alias("ranges"),
    )
    sources = LookupTable(sources, ["key"])
    plan = sources.table.join(_plan_partial_epoch(sized_docs, sources), "key", "left")
    return LookupTable(plan, ["key"], with_quotas=F.count_if(F.size("quotas") > 0))


def _with_copies(sized_docs: DataFrame, plan: LookupTable) -> DataFrame:
    """Add each row's ``copies``. Only rows subject to a quota need row numbers across tasks."""

    def add_copies(rows: DataFrame, has_extra_copy: Column) -> DataFrame:
        copies = (F.col("epochs") + coalesce_zero(has_extra_copy.cast("long"))).cast(
            "int"
        )
        return rows.select(
            *sized_docs.columns, "source_size", "target", copies.alias("copies")
        )

    rows = plan.join(sized_docs, spread=["draw"])
    quota = F.try_element_at("quotas", "draw")
    is_sampled = (F.col("draw") < F.col("cutoff")) | F.array_contains(
        "top_up", F.col("draw")
    )
    if not plan.totals["with_quotas"]:
        return add_copies(rows, is_sampled)
    duplicates = rows.where(quota.isNotNull()).withColumn(
        "arrival", F.monotonically_increasing_id()
    )
    order_by = [F.xxhash64(F.struct(*sized_docs.columns).cast("string")), "arrival"]
    numbered = with_row_number(write_through(duplicates), ["key", "draw"], order_by)
    quota_rows = add_copies(numbered, F.col("position") <= quota)
    return add_copies(rows.where(quota.isNull()), is_sampled).union(quota_rows)


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many ``copies`` of each row the mixture contains.

    Also returns ``doc_id``, ``source``, the ``size`` in words, the words ``taken``, and the
    ``source_size`` and ``target`` of the row's source. Each source is repeated for its full epochs,
    and a seeded sample of its documents fills the remainder to within half a document. If the
    budget exceeds the combined caps, every source with a positive weight stops at its cap.

    A null text has size 0, and null is treated as a separate source. Sources with no words, or with
    a null or non-positive weight, are excluded from the mixture. Duplicate rows each count as a
    document. Other columns are ignored, empty input produces empty output, and the result does not
    depend on partitioning.
    """
    sized_docs = write_through(_with_size_and_draw(docs, config.seed, F.col("doc_id")))
    return _with_copies(sized_docs, _build_source_plan(sized_docs, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        F.col("key")[0].alias("source"),
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row, with all its columns, by its ``copies`` from :func:`plan_mixture`."""
    plan = _build_source_plan(
        write_through(_with_size_and_draw(docs, config.seed)), config
    )
    rows = _with_copies(
        _with_size_and_draw(docs, config.seed, F.struct("*").alias("row")), plan
    )
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")
