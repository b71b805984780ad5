"""Read the input tables using explicit schemas, resolving columns by name."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.skew import LookupTable
from exprlake.storage import escape_glob

SCHEMAS = {
    "source_requests": (
        "run_id string, dataset string, pipeline_version string, requested_at timestamp, "
        "counts_url string, samples_url string, counts_md5 string, samples_md5 string"
    ),
    "source_files": "url string, landed_at timestamp, content binary",
    "matrix_lines": "run_id string, line_no long, line string",
    "sheet_lines": "run_id string, line_no long, line string",
    "manifests": "run_id string, body string",
    "dim_run": (
        "run_id string, dataset string, pipeline_version string, counts_sha256 string, "
        "samples_sha256 string, loaded_at timestamp"
    ),
    "dim_gene": "run_id string, gene_id long, gene_length long",
    "dim_sample": (
        "run_id string, sample_id string, file_name string, cell_type string, status string, "
        "group_name string"
    ),
    "fact_expression": (
        "run_id string, gene_id long, sample_id string, library_name string, "
        "expression_value long, written_at timestamp"
    ),
    "stage_results": "run_id string, stage string, saved_at timestamp, body string",
    "check_scripts": "script_name string, sql_text string",
}

STAR_TABLES = ("dim_run", "dim_gene", "dim_sample", "fact_expression")

RUN_KEY = ("run_id",)
GENE_KEY = ("run_id", "gene_id")
SAMPLE_KEY = ("run_id", "sample_id")
CELL_KEY = ("run_id", "gene_id", "sample_id")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``folder/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{escape_glob(folder)}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``folder/<table_name>.parquet`` as a stream that picks up new files."""
    # The streaming reader accepts a single file only as a glob pattern, hence the braces. A glob
    # may match nothing, so call the batch reader first to fail fast on a missing path.
    schema = read_table(spark, folder, table_name).schema
    glob_pattern = f"{escape_glob(folder)}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)


@dataclass(frozen=True)
class Star:
    """The four warehouse tables for any number of runs. Keys are scoped to a run.

    ``sizes`` optionally holds each run's recorded ``expression_rows``, used to partition work.
    It may include runs that are not in these tables.
    """

    runs: DataFrame
    genes: DataFrame
    samples: DataFrame
    facts: DataFrame
    sizes: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the tables from ``folder/dim_run.parquet`` and so on."""
        return cls(*(read_table(spark, folder, name) for name in STAR_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by warehouse table name."""
        return dict(zip(STAR_TABLES, (self.runs, self.genes, self.samples, self.facts)))

    def where(self, condition: Column) -> Self:
        """Filter all tables by a condition on ``run_id``."""
        return type(self)(
            *(table.where(condition) for table in self.by_name().values())
        )

    def only(self, runs: DataFrame) -> Self:
        """Filter all tables to the given runs."""
        return self.among(LookupTable(runs.select(*RUN_KEY), RUN_KEY))

    def passing(self, run_metrics: DataFrame, condition: Column) -> Self:
        """Filter to the runs that satisfy a condition on ``run_metrics``, which must list every run.

        If only the excluded runs are small enough to broadcast, anti-join against them instead.
        """
        included_runs = LookupTable(
            run_metrics.where(condition).select(*RUN_KEY), RUN_KEY
        )
        if included_runs.is_small:
            return self.among(included_runs)
        excluded_runs = LookupTable(
            run_metrics.where(~condition.eqNullSafe(True)).select(*RUN_KEY), RUN_KEY
        )
        if not excluded_runs.is_small:
            return self.among(included_runs)
        tables = self.where(F.isnotnull("run_id")).by_name().values()
        return type(self)(
            *(excluded_runs.join(df, "left_anti").select(*df.columns) for df in tables)
        )

    def among(self, run_lookup: LookupTable) -> Self:
        """Filter all tables to the runs in a lookup table."""
        return type(self)(
            run_lookup.pick(self.runs),
            run_lookup.pick(self.genes, "gene_id"),
            run_lookup.pick(self.samples, "sample_id"),
            run_lookup.pick(self.facts, "gene_id", "sample_id"),
            self.sizes,
        )
