"""The command line: the whole workflow, its single stages, and the ready-made queries.

A command saves its results first, and then exits with status 1 if any run or check did not pass.
"""

import inspect
import sys
import uuid
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import exprlake
from exprlake.functions.times import now_literal
from exprlake.operators.provenance import FILE_ROLES, raw_file_digests, requested_urls
from exprlake.operators.user_sql import NotAQuery, warehouse_sql
from exprlake.plans.curate import curate, read_curated
from exprlake.plans.gate import (
    StageFailed,
    gate,
    raise_on_failure,
    read_quality_results,
    read_scripts,
    run_sql_checks,
)
from exprlake.plans.ingest import ingest
from exprlake.plans.load import WAREHOUSE_TABLES, load, read_warehouse
from exprlake.plans.pairs import FilePairs
from exprlake.plans.publish import export_matrices, gate_and_report, write_reports
from exprlake.plans.validate import Settings, read_headers, validate
from exprlake.plans.workflow import Lake
from exprlake.queries import (
    audit,
    deliveries,
    expression,
    models,
    raw,
    streams,
    warehouse,
)
from exprlake.session import build_session, checkpoint
from exprlake.sinks.table_set import TableSet
from exprlake.sources.files import read_file_bodies, find_existing_files, list_files
from exprlake.sources.raw import RawLayer, list_published_runs
from exprlake.sources.tables import SCHEMAS, Star, read_table, stream_table
from exprlake.storage import list_names, qualify_path
from exprlake.streaming.deliveries import curate_arrivals, verify_arrivals
from exprlake.streaming.facts import monitor_quality, track_completion, upsert_facts
from exprlake.streaming.run_board import track_stages

QUERIES = {
    name: function
    for module in (deliveries, raw, warehouse, audit, expression, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each job, the tables that it reads as streams, and those that it reads as they are.
STREAMING_JOBS = {
    "deliveries": (verify_arrivals, ["source_requests", "source_files"], []),
    "matrices": (curate_arrivals, ["source_files"], []),
    "facts": (upsert_facts, ["fact_expression"], []),
    "quality": (monitor_quality, ["fact_expression"], ["dim_gene", "dim_sample"]),
    "completion": (track_completion, ["fact_expression"], ["dim_gene", "dim_sample"]),
    "board": (track_stages, ["stage_results"], []),
}

_SINGLE_DELIVERY_ARGS = ("dataset", "counts", "samples", "counts_md5", "samples_md5")


class UsageError(ValueError):
    """The arguments do not fit together."""


def _build_single_request(spark: SparkSession, args: Namespace) -> DataFrame:
    given = [getattr(args, name) for name in _SINGLE_DELIVERY_ARGS]
    if None in given:
        options = ", ".join(
            f"--{name.replace('_', '-')}" for name in _SINGLE_DELIVERY_ARGS
        )
        raise UsageError(f"Give either --requests or all of {options}.")
    # The same command gives the same run id, so repeating it resumes the run.
    run_id = args.run_id or str(uuid.uuid5(uuid.NAMESPACE_URL, repr(given)))
    values = {
        "run_id": run_id,
        "dataset": args.dataset,
        "pipeline_version": exprlake.__version__,
        "requested_at": now_literal(),
        "counts_url": qualify_path(spark, args.counts),
        "samples_url": qualify_path(spark, args.samples),
        "counts_md5": args.counts_md5,
        "samples_md5": args.samples_md5,
    }
    return spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def _read_deliveries(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    if args.requests:
        kind = "parquet" if args.requests.rstrip("/").endswith(".parquet") else "json"
        requests = spark.read.load(
            args.requests, kind, SCHEMAS["source_requests"], mode="FAILFAST"
        )
    else:
        requests = _build_single_request(spark, args)
    if args.files:
        return requests, spark.read.load(args.files, "parquet", SCHEMAS["source_files"])
    return requests, find_existing_files(requested_urls(requests).table)


def _require_folder(spark: SparkSession, folder: str) -> str:
    if not list_names(spark, folder):
        raise UsageError(f"There is nothing in {folder}.")
    return folder


def _require_table(spark: SparkSession, folder: str, table: str) -> str:
    """Stored tables read as empty until they are written, which would hide a mistyped folder."""
    _require_folder(spark, f"{folder}/{table}")
    return folder


def _open_warehouse(spark: SparkSession, args: Namespace) -> Star:
    return read_warehouse(spark, _require_table(spark, args.warehouse, "dim_run"))


def _read_sql_scripts(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_scripts(spark, args.sql) if args.sql else None


def _open_file_pair(spark: SparkSession, args: Namespace) -> FilePairs:
    if not (args.counts and args.samples):
        raise UsageError("Give either --raw or both --counts and --samples.")
    urls = {
        f"{role}_url": qualify_path(spark, getattr(args, role)) for role in FILE_ROLES
    }
    values = {
        "run_id": args.run_id or str(uuid.uuid5(uuid.NAMESPACE_URL, repr(urls))),
        **urls,
    }
    request = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    files = find_existing_files(requested_urls(request).table)
    return FilePairs.open(request, files, Settings(args.null_limit))


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out, compression="zstd")
    else:
        result.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Take deliveries through all six stages; run it again to resume."""
    lake = Lake(
        spark,
        args.out,
        Settings(args.null_limit),
        scripts=_read_sql_scripts(spark, args),
    )
    outcomes = checkpoint(
        lake.run(*_read_deliveries(spark, args), skip_loaded=args.skip_loaded)
    )
    outcomes.groupBy("outcome").count().show()
    raise_on_failure(outcomes, "outcome", "REPORTED")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Verify deliveries and publish them to a raw folder."""
    raise_on_failure(ingest(*_read_deliveries(spark, args), args.out))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a matrix and its sheet, plain or gzip, or the runs of a raw folder."""
    if args.raw:
        runs = list_published_runs(spark, _require_folder(spark, args.raw))
        layer = RawLayer.read_files(args.raw, runs)
        files = read_headers(layer.matrix_lines, layer.sheet_lines)
        verdicts = validate(
            *files, args.out, args.null_limit, raw_file_digests(args.raw, runs)
        )
    else:
        verdicts = _open_file_pair(spark, args).validate(args.out)
    sizes = ("gene_count", "sample_count", "expression_value_count")
    verdicts.select("run_id", "status", *sizes).show(truncate=False)
    raise_on_failure(verdicts)


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Write a matrix and its sheet, or the valid runs of a raw folder, as typed Parquet."""
    if args.raw:
        layer = RawLayer.read_files(
            args.raw, list_published_runs(spark, _require_folder(spark, args.raw))
        )
        raise_on_failure(curate(layer, args.out, Settings(args.null_limit))[0])
    else:
        raise_on_failure(_open_file_pair(spark, args).curate(args.out), good="CURATED")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load curated runs into a warehouse."""
    curated = read_curated(spark, _require_table(spark, args.curated, "expression"))
    raise_on_failure(load(curated, args.out))


def _gate(spark: SparkSession, args: Namespace) -> None:
    """Run the eight quality checks, and any SQL checks, on every run."""
    raise_on_failure(
        gate(_open_warehouse(spark, args), args.out, _read_sql_scripts(spark, args))
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Gate every run, and keep a report for just those that pass."""
    verdicts = gate_and_report(
        _open_warehouse(spark, args), _read_sql_scripts(spark, args), args.out
    )
    raise_on_failure(verdicts.drop("report"))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the .sql checks in a folder."""
    root = qualify_path(spark, _require_folder(spark, args.scripts))
    files = list_files(spark, root).where(F.col("url").endswith(".sql"))
    scripts = read_file_bodies(files).select(
        F.substr("url", F.lit(len(root) + 2)).alias("script_name"),
        F.col("body").alias("sql_text"),
    )
    raise_on_failure(run_sql_checks(_open_warehouse(spark, args), scripts, args.out))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write a Markdown report for each run that passed its gate."""
    results = read_quality_results(
        spark, _require_table(spark, args.quality, "results")
    )
    write_reports(_open_warehouse(spark, args), results, args.out)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write each clean run as a wide matrix and a sample sheet."""
    export_matrices(_open_warehouse(spark, args), args.out)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a warehouse as one batch, and list the folders that are no longer read."""
    tables = TableSet(
        spark, _require_table(spark, args.warehouse, "dim_run"), WAREHOUSE_TABLES
    )
    tables.compact()
    print("\n".join(tables.unused_folders()))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a read-only query over a warehouse."""
    _output_result(
        warehouse_sql(_open_warehouse(spark, args), args.text, dict(args.param)), args
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a warehouse or a folder of input tables."""
    _output_result(QUERIES[args.name](spark, args.input), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from input tables that grow; run it again to resume."""
    job, streamed, static = STREAMING_JOBS[args.job]
    inputs = [stream_table(spark, args.input, name) for name in streamed]
    inputs += [read_table(spark, args.input, name) for name in static]
    job(*inputs, args.out, every=args.every).awaitTermination()


def _build_option_groups() -> tuple[ArgumentParser, ...]:
    sources, unpacked, limit, checks, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    unpacked.add_argument(
        "--raw", metavar="FOLDER", help="a raw folder, instead of two files"
    )
    unpacked.add_argument("--counts", help="location of a count matrix")
    unpacked.add_argument("--samples", help="location of its sample sheet")
    unpacked.add_argument("--run-id", help="by default derived from the two locations")
    checks.add_argument(
        "--sql", action="append", metavar="FILE", help="a check to gate runs on"
    )
    sources.add_argument(
        "--requests", help="JSON lines or .parquet with one request per row"
    )
    sources.add_argument(
        "--files", help="Parquet table of landed files; by default urls are read"
    )
    sources.add_argument("--dataset", help="name of the dataset, for a single delivery")
    sources.add_argument("--counts", help="location of its gzip count matrix")
    sources.add_argument("--samples", help="location of its sample sheet")
    sources.add_argument("--counts-md5", help="expected MD5 of the unpacked matrix")
    sources.add_argument("--samples-md5", help="expected MD5 of the sheet")
    sources.add_argument(
        "--run-id", help="by default derived from the five options above"
    )
    limit.add_argument(
        "--null-limit",
        type=float,
        default=0.0,
        help="allowed share of missing sheet fields",
    )
    output.add_argument("--out", help="write the result to this new Parquet folder")
    output.add_argument(
        "--rows", type=int, default=50, help="rows to show without --out"
    )
    return sources, unpacked, limit, checks, output


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="exprlake", description=exprlake.__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    sources, unpacked, limit, checks, output = _build_option_groups()

    def add(action: Callable, folders: str, *groups: ArgumentParser) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        about = action.__doc__
        command = commands.add_parser(
            name, help=about, description=about, parents=groups
        )
        command.set_defaults(action=action)
        for folder in folders.split():
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return command

    add(_run, "out", sources, limit, checks).add_argument(
        "--skip-loaded",
        action="store_true",
        help="skip content that is loaded and passed its gate",
    )
    add(_ingest, "out", sources)
    add(_validate, "out", unpacked, limit)
    add(_curate, "out", unpacked, limit)
    add(_load, "curated out")
    add(_gate, "warehouse out", checks)
    add(_release, "warehouse out", checks)
    add(_check, "warehouse scripts out")
    add(_report, "warehouse quality out")
    add(_export, "warehouse out")
    add(_compact, "warehouse")

    sql = add(_sql, "warehouse", output)
    sql.add_argument("text")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    stream = add(_stream, "input out")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every", help='such as "1 minute"; by default it stops when caught up'
    )

    query = add(_query, "input", output)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {QUERIES[name].__doc__}" for name in sorted(QUERIES)
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
    except UsageError as error:
        parser.error(str(error))
    except AnalysisException as error:
        parser.error(error.getMessage().partition("\n")[0])
    except (StageFailed, NotAQuery) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
