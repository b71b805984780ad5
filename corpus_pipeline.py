"""Build a cleaned, deduplicated, mixed and tokenised training corpus from raw documents.

Every stage takes a Spark session, the output of the previous stage, and the input directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.llm.jaccard_join import drop_near_duplicates
from exprlake.llm.line_dedup import drop_repeated_lines
from exprlake.llm.mixing import mix_documents
from exprlake.llm.pieces import PieceTokenizer
from exprlake.llm.quality_rules import filter_documents
from exprlake.llm.queries import STANDARD_MIXTURE
from exprlake.llm.tables import read_table
from exprlake.llm.words import WORD_PATTERN
from exprlake.session import write_through


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return filter_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and recompute ``n_chars``."""
    n_chars = F.coalesce(F.length("text"), "n_chars").cast("long")
    return drop_repeated_lines(docs).withColumn("n_chars", n_chars)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id.

    Documents with no words left are filtered out, because they add nothing to a source and would
    only become empty training examples.
    """
    return mix_documents(docs, STANDARD_MIXTURE).where(
        F.col("text").rlike(WORD_PATTERN)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids with byte offsets, and hash the ids and decoded text."""
    return (
        PieceTokenizer(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            "ids",
            "starts",
            "ends",
            F.sha2("packed", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``sf_dir/documents.parquet`` through all stages, saving each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs
