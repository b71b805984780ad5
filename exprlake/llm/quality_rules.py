"""Quality rules with thresholds fitted to the distribution of each language and source.

A metric's outlier fences are a multiple of its spread away from its median. They are not fixed
quantiles, so a clean source loses no documents, and a code source can have far more symbols than a
prose source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from exprlake.llm.text_statistics import text_statistics
from exprlake.llm.words import with_small_arrow_batches
from exprlake.session import write_through
from exprlake.skew import LookupTable

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class Rule(NamedTuple):
    """A bound on the ratio of two counts, ``count / per``.

    ``least_spread`` is the smallest meaningful difference in the metric. It acts as a floor on the
    spread for groups in which most documents have the same value.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self, counts: Column) -> Column:
        """Compute the metric from a :func:`text_statistics` column."""
        return counts[self.count] / F.greatest(counts[self.per], F.lit(1))


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("punctuation", "n_punctuation", "n_words", 0.15),
    Rule("capitals", "n_upper_words", "n_words", 0.06),
    Rule("top_word", "n_top_word", "n_words", 0.05),
    Rule("doubled_words", "n_doubled_words", "n_words", 0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules to apply, the allowed number of ``spreads`` and the minimum group size.

    A (language, source) group with fewer than ``min_group`` documents falls back to the merged
    sketches of its language, and a language with fewer falls back to those of the whole corpus.
    """

    rules: Sequence[Rule] = RULES
    spreads: float = 5.0
    min_group: int = 50


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _compute_text_counts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    group = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    counts = text_statistics().alias("counts")
    return with_small_arrow_batches(docs).select(
        *passthrough_cols, group.alias("group"), counts
    )


def _build_rule_sketches(counts_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    counts = F.col("counts")
    metrics = (
        F.struct(F.lit(rule.name).alias("rule"), rule.value(counts).alias("value"))
        for rule in policy.rules
    )
    metrics_df = counts_df.where(~_fails_base_rules(counts)).select(
        "group", F.inline(F.array(*metrics))
    )
    return build_sketches(metrics_df, ["group", "rule"], "value")


def sketch_documents(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per ``group`` (language, source) and ``rule``.

    Only documents that pass the base rules are included. Sketches from several batches can be
    stored, unioned and passed to :func:`fit_fences`.
    """
    return _build_rule_sketches(_compute_text_counts(docs), policy)


def fit_fences(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> LookupTable:
    """Fit the ``fences`` of each ``group``: a ``low`` and a ``high`` threshold per ``rule``.

    The spread is twice the distance from the median to the nearer quartile, so outliers on one
    side cannot inflate it until they make up half of a group.
    """
    scopes = [F.slice("group", 1, length) for length in (2, 1, 0)]
    scoped_sketches = write_through(sketches).withColumn(
        "scope", F.explode(F.array(*scopes))
    )
    quartiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    quartiles_df = estimate_quantiles(
        merge_sketches(scoped_sketches, ["scope", "rule"]), ["scope", "rule"], quartiles
    )

    def get_rule_setting(setting: str) -> Column:
        pairs = (
            F.lit(x)
            for rule in policy.rules
            for x in (rule.name, getattr(rule, setting))
        )
        return F.create_map(*pairs)[F.col("rule")]

    lower, median, upper = map(F.col, quartiles)
    spread = F.greatest(
        2 * F.least(median - lower, upper - median), get_rule_setting("least_spread")
    )
    low = F.when(
        get_rule_setting("two_sided"), median - policy.spreads * spread
    ).otherwise(0.0)
    fence = F.struct(
        "rule", low.alias("low"), (median + policy.spreads * spread).alias("high")
    )
    has_enough_docs = (F.max("count") >= policy.min_group) | (F.size("scope") == 0)
    scope_fences = F.when(has_enough_docs, F.sort_array(F.collect_list(fence)))
    fences_by_scope = LookupTable(
        quartiles_df.groupBy("scope").agg(scope_fences.alias("own")), ["scope"]
    )

    group_fences = fences_by_scope.table.where(F.size("scope") == 2).toDF(
        "group", "fences"
    )
    for fallback_scope in scopes[1:]:
        group_fences = fences_by_scope.join(
            group_fences.withColumn("scope", fallback_scope), spread=["group"]
        )
        group_fences = group_fences.select(
            "group", F.coalesce("fences", "own").alias("fences")
        )
    return LookupTable(group_fences, ["group"])


def _apply_rules(
    counts_df: DataFrame, fences: LookupTable, policy: QualityPolicy
) -> DataFrame:
    counts = F.col("counts")

    def is_violated(fence: Column) -> Column:
        value = F.coalesce(
            *(F.when(fence.rule == r.name, r.value(counts)) for r in policy.rules)
        )
        return ~value.between(fence.low, fence.high)

    violated_rules = F.when(
        ~_fails_base_rules(counts), F.filter("fences", is_violated)["rule"]
    )
    evaluated_df = fences.join(counts_df, "left", spread=["counts"]).withColumns(
        {
            "base_failed": _fails_base_rules(counts),
            "broken_rules": F.coalesce(violated_rules, F.array()),
        }
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def evaluate_documents(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``broken_rules`` and ``kept``.

    The base rules reject texts under 20 words (including null and empty texts) and texts with over
    30% of their words in repeated passages. The rest are checked against the fences for their
    ``lang`` and ``source``, with null treated as an ordinary key value. Fences are inclusive.
    Duplicate rows are each counted and preserved. Other columns are ignored, and empty input gives
    empty output.
    """
    counts_df = write_through(_compute_text_counts(docs, F.col("doc_id")))
    evaluated_df = _apply_rules(
        counts_df, fit_fences(_build_rule_sketches(counts_df, policy), policy), policy
    )
    return evaluated_df.select(
        "doc_id", "counts.*", "base_failed", "broken_rules", "kept"
    )


def filter_documents(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    fences: LookupTable | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their columns.

    Text statistics are computed twice, which is cheaper than shuffling the texts to join them with
    their results. With pre-fitted ``fences`` they are computed once, and groups missing from
    ``fences`` are checked against the base rules only.
    """
    fences = fences or fit_fences(sketch_documents(docs, policy), policy)
    counts_df = _compute_text_counts(docs, F.struct("*").alias("row"))
    return _apply_rules(counts_df, fences, policy).where("kept").select("row.*")
