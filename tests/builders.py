"""Builders for small test inputs. All names and counts are synthetic."""

import gzip
import hashlib
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from exprlake.sources.raw import RawLayer
from exprlake.sources.tables import SCHEMAS, STAR_TABLES, Star

MATRIX = "EntrezGeneID\tLength\tA-1_fc\tB-2_fc\n11\t900\t5\t6\n12\t700\t8\t9\n"
SHEET = (
    "FileName\tSampleName\tCellType\tStatus\n"
    "a.fq\tA.1\tGlial\tcontrol\n"
    "b.fq\tB.2\tglial\tfasted\n"
)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from the same arguments as :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    data = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in data.to_pylist()), key=repr)


def rows_by_key(df: DataFrame, key: str = "run_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def lines(spark: SparkSession, text_by_run: dict[str, str]) -> DataFrame:
    """Build a DataFrame of numbered lines from each run's text."""
    rows = [
        (run, line_number, line)
        for run, text in text_by_run.items()
        for line_number, line in enumerate(text.split("\n")[:-1], start=1)
    ]
    return table(spark, "matrix_lines", rows)


def make_manifest(dataset: str | None = "study") -> str:
    """Build a JSON manifest with only the fields required for a run record."""
    sources = {"counts": {"sha256": "c"}, "samples": {"sha256": "s"}}
    return json.dumps(
        {"dataset": dataset, "pipeline_version": "1", "sources": sources}, indent=2
    )


def make_raw_layer(spark: SparkSession, runs: dict[str, tuple]) -> RawLayer:
    """Build a raw layer from each run's (matrix, sheet, manifest). The manifest may be None."""
    return RawLayer(
        lines(spark, {run: files[0] for run, files in runs.items()}),
        lines(spark, {run: files[1] for run, files in runs.items()}),
        table(
            spark,
            "manifests",
            [(run, files[2]) for run, files in runs.items() if files[2]],
        ),
    )


def md5(data: bytes) -> str:
    """Return the MD5 hex digest, as a publisher would provide it."""
    return hashlib.md5(data).hexdigest()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def delivery(
    run: str, matrix: str | bytes = MATRIX, sheet: str = SHEET, **changes
) -> tuple:
    """Build a request row and its two file rows. ``changes`` overrides request fields."""
    counts = matrix.encode() if isinstance(matrix, str) else matrix
    samples = sheet.encode()
    request = {
        "run_id": run,
        "dataset": "study",
        "pipeline_version": "1",
        "requested_at": at(1),
        "counts_url": f"{run}/counts.gz",
        "samples_url": f"{run}/samples.txt",
        "counts_md5": md5(counts),
        "samples_md5": md5(samples),
    }
    files = [
        (request["counts_url"], at(0), gzip.compress(counts, mtime=0)),
        (request["samples_url"], at(2), samples),
    ]
    return tuple({**request, **changes}.values()), files


def make_deliveries(
    spark: SparkSession, *deliveries: tuple
) -> tuple[DataFrame, DataFrame]:
    """Build the request and file DataFrames for the given deliveries."""
    requests = table(spark, "source_requests", [request for request, _ in deliveries])
    return requests, table(
        spark, "source_files", [file for _, files in deliveries for file in files]
    )


def run_rows(
    run: str, dataset: str = "study", hour: float = 0, count: int = 5
) -> dict[str, list]:
    """Build mutable row lists, keyed by table, for a valid run with two genes and two samples."""
    return {
        "dim_run": [(run, dataset, "1", "c", "s", at(hour))],
        "dim_gene": [(run, 11, 900), (run, 12, 1700)],
        "dim_sample": [
            (run, name, "f", "glial", "control", "glial.control") for name in "AB"
        ],
        "fact_expression": [
            (run, gene, name, f"{name}_fc", count, at(hour))
            for gene in (11, 12)
            for name in "AB"
        ],
    }


def make_star_schema(spark: SparkSession, *runs: dict[str, list]) -> Star:
    """Build the star schema tables for the given runs."""
    return Star(
        *(
            table(spark, name, [r for run in runs for r in run[name]])
            for name in STAR_TABLES
        )
    )


def facts(spark: SparkSession, cells: list[tuple]) -> DataFrame:
    """Build a fact table from (run, gene, sample, count) tuples."""
    rows = [
        (run, gene, sample, sample, count, at(0)) for run, gene, sample, count in cells
    ]
    return table(spark, "fact_expression", rows)


def snapshot_mtimes(folder: str) -> dict[str, int]:
    """Map the relative path of every file under a folder to its modification time."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
