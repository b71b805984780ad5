"""Load: enforce constraints and publish runs to the star schema, atomically per run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.numbers import coalesce_zero
from exprlake.functions.times import now_iso_string
from exprlake.operators.constraints import check_load_constraints, meets_constraints
from exprlake.operators.quality import run_tallies
from exprlake.operators.summaries import latest_runs, run_sizes
from exprlake.session import checkpoint
from exprlake.sinks.table_set import (
    ROWS_PER_SORT,
    Batch,
    TableSpec,
    TableSet,
    TableStats,
)
from exprlake.skew import LookupTable
from exprlake.sources.documents import SUMMARY_SCHEMAS
from exprlake.sources.tables import RUN_KEY, SAMPLE_KEY, SCHEMAS, STAR_TABLES, Star

# Only the latest run published under each upsert key (``place``) is visible. The key is the run ID
# in a warehouse that keeps all runs, and the dataset in one that keeps only the current run.
WAREHOUSE_TABLES = {
    "published": TableSpec("place string, run_id string", ("place",)),
    **{
        name: TableSpec(SCHEMAS[name], RUN_KEY, "published", bucketed=name != "dim_run")
        for name in STAR_TABLES
    },
    "run_sizes": TableSpec(
        "run_id string, genes long, samples long, expression_rows long, total_count long, "
        "group_count long",
        RUN_KEY,
        "published",
    ),
    "load_reports": TableSpec(SUMMARY_SCHEMAS["load"], RUN_KEY, "published", "json"),
}


def read_warehouse(
    spark: SparkSession, folder: str, runs: LookupTable | None = None
) -> Star:
    """Read the visible runs of a warehouse, optionally filtered to ``runs``."""
    return Star(
        *TableSet(spark, folder, WAREHOUSE_TABLES).read_together(
            *STAR_TABLES, among=runs
        )
    )


def _run_fact_counts(run_metrics: DataFrame) -> LookupTable:
    """Build a lookup of fact row counts per run, with their sum in ``totals["facts"]``."""
    fact_counts = run_metrics.select("run_id", F.col("fact_rows").alias("rows"))
    return LookupTable(fact_counts, RUN_KEY, facts=coalesce_zero(F.sum("rows")))


def _write_runs(batch: Batch, star: Star, runs: LookupTable, place: str) -> None:
    """Write runs without committing them, and build load reports from the written row counts."""
    is_large = runs.totals["facts"] > ROWS_PER_SORT
    table_stats = (
        {"fact_expression": TableStats(runs.table, SAMPLE_KEY)} if is_large else None
    )
    batch.write(volumes=table_stats, **star.by_name())
    written = Star(*map(batch.read, STAR_TABLES))
    published = written.runs.withColumn("place", F.col(place))
    batch.write(published=published, run_sizes=run_sizes(written))
    row_counts = F.expr(
        "struct(genes AS dim_gene, samples AS dim_sample, expression_rows AS fact_expression)"
    )
    report_columns = {
        "loaded_at": now_iso_string(),
        "status": F.lit("PASS"),
        "tables": row_counts,
    }
    batch.write(load_reports=batch.read("run_sizes").withColumns(report_columns))


def publish_runs(
    star: Star,
    run_metrics: DataFrame,
    folder: str,
    before_publish: Callable[[], None] | None = None,
) -> Batch:
    """Upsert the runs whose ``run_metrics`` meet all constraints, replacing any earlier load.

    ``before_publish`` is called after the rows are written and before the commit. If it raises,
    the warehouse is left unchanged.
    """
    runs = _run_fact_counts(run_metrics.where(meets_constraints()))
    return _write_and_commit(star.among(runs), runs, folder, before_publish)


def _write_and_commit(
    star: Star,
    runs: LookupTable,
    folder: str,
    before_publish: Callable[[], None] | None,
) -> Batch:
    batch = TableSet(star.runs.sparkSession, folder, WAREHOUSE_TABLES).begin()
    _write_runs(batch, star, runs, place="run_id")
    if before_publish:
        before_publish()
    batch.commit()
    return batch


def load(
    star: Star, folder: str, before_publish: Callable[[], None] | None = None
) -> DataFrame:
    """Load all runs as in :func:`publish_runs`; return violations and loaded row counts per run."""
    run_metrics = checkpoint(run_tallies(star))
    constraint_results = check_load_constraints(star, run_metrics)
    runs = _run_fact_counts(run_metrics.where(meets_constraints()))
    batch = _write_and_commit(
        star.passing(run_metrics, meets_constraints()), runs, folder, before_publish
    )
    return constraint_results.join(batch.read("run_sizes"), "run_id", "left").select(
        *constraint_results.columns,
        coalesce_zero("genes").alias("genes_loaded"),
        coalesce_zero("samples").alias("samples_loaded"),
        coalesce_zero("expression_rows").alias("facts_loaded"),
    )


def refresh_current(star: Star, folder: str) -> None:
    """Upsert the latest loadable run for each dataset, unless the stored run is newer."""
    warehouse = TableSet(star.runs.sparkSession, folder, WAREHOUSE_TABLES)
    batch = warehouse.begin()
    current_runs = warehouse.read("dim_run")
    run_metrics = checkpoint(run_tallies(star).where(meets_constraints()))
    loadable_runs = star.runs.join(run_metrics, "run_id", "left_semi")
    new_runs = latest_runs(loadable_runs.unionByName(current_runs)).join(
        current_runs, "run_id", "left_anti"
    )
    new_runs = _run_fact_counts(run_metrics.join(new_runs, "run_id", "left_semi"))
    if not new_runs.is_empty:
        _write_runs(batch, star.among(new_runs), new_runs, place="dataset")
        batch.commit()
