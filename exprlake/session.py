"""SparkSession setup and fault-tolerant materialization of intermediate results."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from exprlake.storage import escape_glob, hadoop_path

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A fact row compresses to about three bytes, so even a small file needs several tasks and is
    # unsafe to broadcast. AQE's runtime statistics are more reliable, so its threshold is higher.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single workflow generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

CONCURRENT_JOBS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for this library. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("exprlake")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="exprlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/exprlake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, fully discarding the upstream plan.

    By contrast, :func:`checkpoint` inherits that plan's partitioning and size estimate. Both
    compound across loop iterations, and the estimate is far too low for lines read from a short
    list of files. The scratch directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "rows")
    rows.write.parquet(scratch_dir, compression="zstd")
    fs, path = hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir))


def execute(rows: DataFrame) -> None:
    """Evaluate ``rows`` for their side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


def write_with_metrics[T](
    write_fn: Callable[[DataFrame], T], rows: DataFrame, **metrics: Column
) -> tuple[T, dict]:
    """Call ``write_fn`` on ``rows``; return its result and ``metrics`` observed in the same job."""
    observation = Observation()
    result = write_fn(
        rows.observe(observation, *(agg.alias(name) for name, agg in metrics.items()))
    )
    return result, observation.get


def write_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with :func:`write_through` and return the result and its row count."""
    materialized, metrics = write_with_metrics(
        write_through, rows, size=F.count(F.lit(1))
    )
    return materialized, metrics["size"]


class _PickleByValue:
    """Wrapper that unpickles to its value, whose classes are serialized instead of imported."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size does not reflect the workload."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return max(cores, min(shuffle_partitions, 4 * cores))


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an independent Spark action for each item concurrently, in the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
