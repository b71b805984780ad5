"""Corpus table schemas and a reader that resolves their columns by name."""

from pyspark.sql import DataFrame, SparkSession

from exprlake.storage import escape_glob

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``, which may be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )
