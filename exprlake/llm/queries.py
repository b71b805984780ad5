"""Predefined corpus queries. Each takes a SparkSession and the folder of the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.llm.jaccard_join import find_near_duplicate_components
from exprlake.llm.line_dedup import deduplicate_lines
from exprlake.llm.mixing import MixtureConfig, cyclic_weights, plan_mixture
from exprlake.llm.nearest import find_nearest_neighbours
from exprlake.llm.personal_data import RECOGNIZERS, find_personal_data
from exprlake.llm.pieces import PieceTokenizer
from exprlake.llm.quality_classifier import classify_quality
from exprlake.llm.quality_rules import evaluate_documents
from exprlake.llm.tables import read_table
from exprlake.llm.toxicity import score_toxicity

STANDARD_MIXTURE = MixtureConfig(cyclic_weights([1, 2, 3]), budget=1.0, max_epochs=3)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _with_prediction(
    scored_df: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return (
        PieceTokenizer(spark)
        .round_trip(_read_documents(spark, folder))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2("packed", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every embedding whose id is divisible by 100."""
    return find_nearest_neighbours(
        read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.85 on four-word shingles."""
    return find_near_duplicate_components(
        _read_documents(spark, folder), width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality, holding out a third of the labels for evaluation."""
    held_out = _in_fold(3, 1)
    train_labels = read_table(spark, folder, "labels").where(~held_out)
    return _with_prediction(
        classify_quality(_read_documents(spark, folder), train_labels), held_out
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and violated rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = evaluate_documents(_read_documents(spark, folder))
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans and scores, plus counts and a digest of the four ``certain`` kinds."""
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(entries, ",")

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines and dropped boilerplate lines, and hash the remaining text."""
    return deduplicate_lines(_read_documents(spark, folder)).select(
        "doc_id",
        "n_lines",
        F.size("removed").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a fifth of the labels."""
    held_out = _in_fold(5, 0)
    train_labels = read_table(spark, folder, "labels").where(~held_out)
    return _with_prediction(
        score_toxicity(_read_documents(spark, folder), train_labels),
        held_out,
        "evidence",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words taken per document, with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    return plan_mixture(_read_documents(spark, folder), STANDARD_MIXTURE)
