"""Streaming jobs that verify deliveries and curate count matrices as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exprlake.functions.labels import pass_if, is_pass
from exprlake.functions.numbers import exact_sum, coalesce_zero
from exprlake.operators.provenance import requested_urls, verify_deliveries
from exprlake.operators.reshape import expression_table
from exprlake.operators.validation import validate_matrices
from exprlake.session import checkpoint
from exprlake.sinks.table_set import Batch, TableSpec, TableSet
from exprlake.skew import union_by_name
from exprlake.sources.files import (
    FILE_DIGEST_SCHEMA,
    digest_files,
    read_file_lines,
    has_gzip_extension,
)
from exprlake.sources.tables import RUN_KEY, SCHEMAS
from exprlake.sources.tsv import Dialect, CountMatrices
from exprlake.streaming.runner import start_merge_stream

DELIVERY_TABLES = {
    "files": TableSpec(FILE_DIGEST_SCHEMA, ("url",), bucketed=True),
    "requests": TableSpec(
        f"{SCHEMAS['source_requests']}, status string, ready_at timestamp", RUN_KEY
    ),
}

MATRIX_TABLES = {
    "files": TableSpec("url string, status string", ("url",), bucketed=True),
    "expression": TableSpec(
        "url string, gene_id long, sample_id string, library_name string, expression_value long",
        ("url",),
        "files",
        bucketed=True,
    ),
    "quarantine": TableSpec(
        "url string, status string, reason string", ("url",), "files", bucketed=True
    ),
}


def verify_arrivals(
    requests: DataFrame, files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track each request's status: WAITING until both of its files arrive, then PASS or FAIL.

    Each file is hashed once, on arrival, and only its digests are stored for later requests.
    """
    tables = TableSet(requests.sparkSession, folder, DELIVERY_TABLES)
    digests = digest_files(files)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = checkpoint(batch_df)
        stored_requests = tables.read("requests")
        new_requests = batch_df.where(F.isnotnull("run_id")).join(
            stored_requests, "run_id", "left_anti"
        )
        pending = union_by_name(
            new_requests, stored_requests.where("status = 'WAITING'")
        ).select(*requests.columns)
        pending = checkpoint(pending)

        new_files = batch_df.where(F.isnotnull("url")).select(*digests.columns)
        stored_files = tables.read("files", among=requested_urls(pending))
        available_files = union_by_name(
            new_files, stored_files.join(new_files, "url", "left_anti")
        )
        is_ready = F.isnotnull("counts_landed_at") & F.isnotnull("samples_landed_at")
        ready_at = F.greatest("requested_at", "counts_landed_at", "samples_landed_at")
        statuses = verify_deliveries(pending, available_files).withColumns(
            {
                "status": F.when(is_ready, pass_if(is_pass())).otherwise("WAITING"),
                "ready_at": F.when(is_ready, ready_at),
            }
        )
        batch.write(
            files=new_files,
            requests=statuses.join(stored_requests, ["run_id", "status"], "left_anti"),
        )

    return start_merge_stream(
        union_by_name(requests, digests), tables, merge_batch, every
    )


def read_delivery_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the request statuses maintained by :func:`verify_arrivals`."""
    requests = TableSet(spark, folder, DELIVERY_TABLES).read("requests")
    return requests.select("run_id", "dataset", "status", "ready_at")


def curate_arrivals(
    files: DataFrame,
    folder: str,
    dialect: Dialect = Dialect(),
    every: str | None = None,
) -> StreamingQuery:
    """Append valid gzip matrices to a long-format expression table and quarantine invalid ones."""
    tables = TableSet(files.sparkSession, folder, MATRIX_TABLES)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        matrices = CountMatrices.of(read_file_lines(batch_df), "url", dialect)
        status = F.when(~F.col("readable"), "UNREADABLE").when(
            F.isnull("reason"), "CURATED"
        )
        validation_results = validate_matrices(matrices, batch_df)
        validation_results = checkpoint(
            validation_results.withColumn("status", status.otherwise("INVALID"))
        )
        batch.write(
            expression=expression_table(
                matrices.only(validation_results.where(F.isnull("reason")))
            ),
            files=validation_results,
            quarantine=validation_results.where(F.isnotnull("reason")),
        )

    return start_merge_stream(
        files.where(has_gzip_extension()), tables, merge_batch, every
    )


def read_curated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, row count and total count per file from :func:`curate_arrivals`."""
    files, expression = TableSet(spark, folder, MATRIX_TABLES).read_together(
        "files", "expression"
    )
    file_totals = expression.groupBy("url").agg(
        F.count("*").alias("rows"), exact_sum("expression_value").alias("total")
    )
    return files.join(file_totals, "url", "left").select(
        "url",
        "status",
        coalesce_zero("rows").alias("expression_rows"),
        F.when(F.isnull("rows"), 0).otherwise(F.col("total")).alias("total_count"),
    )
