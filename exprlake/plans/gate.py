"""Quality gate: run the built-in and user-defined data quality checks and save the results."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.json_text import JSON_WRITE_OPTIONS
from exprlake.functions.labels import pass_if, is_pass
from exprlake.functions.numbers import coalesce_zero
from exprlake.functions.times import now_iso_string
from exprlake.operators.quality import evaluate_quality_gate, run_tallies
from exprlake.operators.user_sql import NotAQuery, read_only_query, warehouse_views
from exprlake.session import checkpoint, run_concurrently
from exprlake.sinks.table_set import TableSpec, TableSet
from exprlake.skew import LookupTable, union_by_name
from exprlake.sources.documents import SUMMARY_SCHEMAS
from exprlake.sources.files import read_file_bodies, find_existing_files
from exprlake.sources.tables import RUN_KEY, Star
from exprlake.storage import qualify_path

# Scripts can return any number of checks, so each is stored as a JSON record separate from the
# run's result. A check with no ``run_id`` applies to all runs with the same ``checked_at``.
_SCRIPT_CHECKS_SCHEMA = "checked_at string, failed boolean, result variant, run_id string, script_name string"
QUALITY_TABLES = {
    "results": TableSpec(SUMMARY_SCHEMAS["quality"], RUN_KEY, format="json"),
    "script_checks": TableSpec(_SCRIPT_CHECKS_SCHEMA, RUN_KEY, "results", "json"),
    "common_checks": TableSpec(_SCRIPT_CHECKS_SCHEMA, format="json"),
}

SCRIPT_RESULT_TABLES = {
    "verdicts": TableSpec(
        "check_count long, error string, failed_count long, script_name string, status string",
        ("script_name",),
        format="json",
    ),
    "checks": TableSpec(
        "result variant, script_name string", ("script_name",), "verdicts", "json"
    ),
}


class StageFailed(RuntimeError):
    """Raised when some runs or checks did not pass. Their results have already been saved."""


def raise_on_failure(
    results: DataFrame, column: str = "status", good: str = "PASS"
) -> None:
    """Raise :class:`StageFailed` with example rows if any ``column`` value is not ``good``."""
    failures = results.where(~F.col(column).eqNullSafe(good))
    examples = failures.select(F.to_json(F.struct("*"))).take(20)
    if examples:
        examples_text = "\n".join(example[0] for example in examples)
        raise StageFailed(f"{failures.count()} did not pass, such as:\n{examples_text}")


def read_scripts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read SQL files into ``script_name`` and ``sql_text``; the text is null for a missing file."""
    urls = F.lit(sorted({qualify_path(spark, path) for path in paths}))
    urls = spark.range(1, numPartitions=1).select(F.explode(urls).alias("url"))
    scripts = urls.join(read_file_bodies(find_existing_files(urls)), "url", "left")
    return checkpoint(scripts.toDF("script_name", "sql_text"))


def _execute_check_script(
    spark: SparkSession, script_name: str, sql_text: str | None
) -> DataFrame:
    """Execute a script eagerly and return each full result row with a ``failed`` flag."""
    if sql_text is None:
        raise NotAQuery("The script is absent or not UTF-8.")
    result_df = read_only_query(spark, sql_text)
    unique_names, seen = [], set()
    for position, column in enumerate(result_df.columns, start=1):
        unique_names.append(
            f"{column}_{position}" if column.lower() in seen else column
        )
        seen.add(column.lower())
    if "status" not in seen:
        raise NotAQuery("The result has no status column.")
    checks = result_df.toDF(*unique_names).select(
        F.lit(script_name).alias("script_name"),
        (F.col("run_id") if "run_id" in seen else F.lit(None))
        .cast("string")
        .alias("run_id"),
        F.parse_json(F.to_json(F.struct("*"), JSON_WRITE_OPTIONS)).alias("result"),
        F.col("status").cast("string").alias("status"),
    )
    return checkpoint(checks.withColumn("failed", ~is_pass()).drop("status"))


def _run_scripts(star: Star, scripts: DataFrame) -> DataFrame:
    """Run all scripts and return their checks, plus one row per script with its ``error``, if any."""
    with warehouse_views(star) as spark:

        def try_run_script(script: Row) -> DataFrame:
            script_name, sql_text = script
            script_df = spark.range(1, numPartitions=1).select(
                F.lit(script_name).alias("script_name")
            )
            try:
                return union_by_name(
                    script_df, _execute_check_script(spark, script_name, sql_text)
                )
            except (NotAQuery, PySparkException, Py4JJavaError) as error:
                return script_df.withColumn(
                    "error", F.lit(str(error).strip().partition("\n")[0])
                )

        # SQL can only be planned on the driver, so fetch the scripts; their results stay distributed.
        script_rows = scripts.select("script_name", "sql_text").toLocalIterator()
        result_dfs = run_concurrently(spark, try_run_script, script_rows)

    schema = "script_name string, run_id string, result variant, failed boolean, error string"
    return union_by_name(spark.createDataFrame([], schema).limit(0), *result_dfs)


def run_sql_checks(star: Star, scripts: DataFrame, folder: str) -> DataFrame:
    """Run each script's ``sql_text`` read-only, save its rows as JSON, and return its summary.

    Every result row is a check that passes if its ``status`` is exactly PASS. A script that is
    rejected or fails to run gets status ERROR and an ``error`` message; the others still run.
    """
    results = _run_scripts(star, scripts)
    has_no_error = F.max("error").isNull()
    summaries = results.groupBy("script_name").agg(
        F.when(has_no_error, F.count("failed")).alias("check_count"),
        F.when(has_no_error, F.count_if("failed")).alias("failed_count"),
        F.when(has_no_error, pass_if(F.count_if("failed") == 0))
        .otherwise("ERROR")
        .alias("status"),
        F.max("error").alias("error"),
    )
    batch = TableSet(results.sparkSession, folder, SCRIPT_RESULT_TABLES).publish(
        verdicts=summaries, checks=results.where(F.isnotnull("failed"))
    )
    return batch.read("verdicts").select(*summaries.columns)


def _run_gate_scripts(star: Star, scripts: DataFrame) -> DataFrame:
    """Return the scripts' checks, treating a script error as one failed check with no ``run_id``."""
    error_result = F.to_variant_object(
        F.struct("error", F.lit("ERROR").alias("status"))
    )
    checks = _run_scripts(star, scripts).where(
        F.isnotnull("failed") | F.isnotnull("error")
    )
    return checks.withColumn("result", F.coalesce("result", error_result)).fillna(
        {"failed": True}
    )


def _with_script_checks(builtin_results: DataFrame, checks: DataFrame) -> DataFrame:
    agg_exprs = (
        F.count("*").alias("more"),
        F.count_if("failed").alias("more_failed"),
        F.collect_set(F.when(F.col("failed"), F.col("script_name"))).alias("scripts"),
    )
    common_totals = checks.where(F.isnull("run_id")).agg(*agg_exprs).first()
    failed_scripts = F.sort_array(
        F.array_union(F.coalesce("scripts", F.array()), F.lit(common_totals.scripts))
    )
    combined_df = builtin_results.join(
        checks.groupBy("run_id").agg(*agg_exprs), "run_id", "left"
    ).withColumns(
        {
            "check_count": F.col("check_count")
            + coalesce_zero("more")
            + common_totals.more,
            "failed_count": F.col("failed_count")
            + coalesce_zero("more_failed")
            + common_totals.more_failed,
            "failed_checks": F.concat_ws(
                ",", F.nullif("failed_checks", F.lit("")), failed_scripts
            ),
        }
    )
    results = combined_df.withColumn("status", pass_if(F.col("failed_count") == 0))
    return results.select(*builtin_results.columns)


def gate(
    star: Star,
    folder: str,
    scripts: DataFrame | None = None,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Run the eight built-in checks and any ``scripts``, then save and return each run's result.

    Each row a script returns is a check on the run in its ``run_id``, or on every run if it has none.
    If ``metrics`` from :func:`run_tallies` is given, only the runs it contains are evaluated.
    """
    builtin_results = evaluate_quality_gate(
        run_tallies(star) if metrics is None else metrics
    )
    if scripts is None:
        tables = {"results": checkpoint(builtin_results)}
    else:
        checks = _run_gate_scripts(star, scripts)
        results = checkpoint(_with_script_checks(builtin_results, checks))
        tables = {
            "results": results,
            "script_checks": LookupTable.of_keys(results).pick(checks),
            "common_checks": checks.where(F.isnull("run_id")),
        }
    checked_at = now_iso_string()
    timestamped_tables = {
        name: df.withColumn("checked_at", checked_at) for name, df in tables.items()
    }
    TableSet(builtin_results.sparkSession, folder, QUALITY_TABLES).publish(
        **timestamped_tables
    )
    return tables["results"].drop("checks")


def read_quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest result saved by :func:`gate` for each run."""
    return TableSet(spark, folder, QUALITY_TABLES).read("results")
