"""Document quality scoring with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import flatten_lists
from exprlake.llm.boosted_trees import BoostingConfig, TreeEnsemble
from exprlake.llm.sampling import bounded_sample, build_label_lookup
from exprlake.llm.text_statistics import COUNTS, text_statistics
from exprlake.llm.words import with_small_arrow_batches
from exprlake.session import write_through

# Every count except the word count itself is normalised to a rate.
_FEATURE_DENOMINATORS = {name: "n_words" for name in COUNTS if name != "n_words"} | {
    "n_dup_lines": "n_lines"
}


def _build_features(counts: Column) -> Column:
    rates = (
        counts[name] / F.greatest(counts[denom], F.lit(1))
        for name, denom in _FEATURE_DENOMINATORS.items()
    )
    return F.array(counts["n_words"].cast("double"), *rates)


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(features).reshape(-1, 1 + len(_FEATURE_DENOMINATORS))


def fit_quality_model(
    counts_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 200_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train on a seeded sample of at most ``max_examples`` labelled ``doc_id, counts`` rows."""
    labelled_df = build_label_lookup(labels, label_col).join(
        counts_df.select("doc_id", "counts")
    )
    sample = bounded_sample(
        labelled_df, labelled_df.count(), max_examples, ["doc_id", "counts"]
    )
    examples = sample.select(
        _build_features(F.col("counts")).alias("features"), "label"
    ).toArrow()
    return TreeEnsemble.fit(
        _to_feature_matrix(examples["features"]), np.asarray(examples["label"]), config
    )


def quality_score(model: TreeEnsemble, counts: Column) -> Column:
    """Predict the probability of label 1 from a :func:`text_statistics` column."""

    def predict(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(features)))

    return F.arrow_udf(predict, "double")(_build_features(counts))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 200_000,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id`` with a ``score`` from 0 to 1.

    Texts are read once and never shuffled, and a row's score depends only on its text. Null text is
    treated as empty, duplicate rows are preserved, and other columns are ignored. Null labels are
    ignored and conflicting labels are averaged. With no labels, every score is 0.5.
    """
    counts = text_statistics().alias("counts")
    counts_df = write_through(
        with_small_arrow_batches(docs).select(F.col("doc_id").cast("long"), counts)
    )
    model = fit_quality_model(counts_df, labels, label_col, max_examples, config)
    return counts_df.select(
        "doc_id", quality_score(model, F.col("counts")).alias("score")
    )
