"""Data provenance: fingerprints, checksums, manifests and run records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.json_text import JSON_WRITE_OPTIONS, is_json_object
from exprlake.functions.labels import pass_if, is_pass
from exprlake.operators.quality import passes_all_checks, run_tallies
from exprlake.session import checkpoint
from exprlake.skew import (
    LookupTable,
    first_per_group,
    salted_join,
    adaptive_skew_join,
    union_by_name,
)
from exprlake.sources.documents import scan_manifests
from exprlake.sources.files import digest_files, has_gzip_extension
from exprlake.sources.line_files import digest_lines
from exprlake.sources.raw import (
    COUNTS_FILE,
    SAMPLES_FILE,
    RawLayer,
    list_published_files,
    run_id_from_url,
)
from exprlake.sources.tables import Star

FILE_ROLES = ("counts", "samples")
SOURCE_FINGERPRINT = ("dataset", "pipeline_version", "counts_sha256", "samples_sha256")


def _content_digests() -> Column:
    """Return the digests of a file's content, decompressed if it has a gzip extension."""
    return F.when(has_gzip_extension(), F.col("unpacked")).otherwise(F.col("stored"))


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's content size and digests, plus compressed size and SHA-256 for ``.gz``."""
    content = _content_digests()
    compressed = F.when(has_gzip_extension(), F.col("stored"))
    return digest_files(files).select(
        "url",
        content.isNotNull().alias("readable"),
        *(content[name].alias(name) for name in ("bytes", "md5", "sha256")),
        *(compressed[name].alias(f"compressed_{name}") for name in ("bytes", "sha256")),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with duplicate content, each with the URL of the earliest landed copy."""
    digests = digest_files(files).select(
        "url", "landed_at", _content_digests()["sha256"].alias("sha256")
    )
    digests = checkpoint(digests.where(F.isnotnull("sha256")))
    hash_groups = digests.groupBy("sha256").agg(
        F.min(F.struct("landed_at", "url"))["url"].alias("first_url"),
        F.count("*").alias("copies"),
    )
    duplicates = salted_join(
        digests, hash_groups.where("copies > 1"), ["sha256"], ["url"]
    )
    return duplicates.select("url", "first_url", "copies")


def requested_files(requests: DataFrame, **fields: str) -> DataFrame:
    """Unpivot requests to one row per file ``role``, with its ``url`` and any extra ``fields``."""
    file_structs = (
        F.struct(
            F.lit(role).alias("role"),
            F.col(f"{role}_url").alias("url"),
            *(F.col(f"{role}_{field}").alias(name) for name, field in fields.items()),
        )
        for role in FILE_ROLES
    )
    return requests.select("run_id", F.inline(F.array(*file_structs)))


def requested_urls(requests: DataFrame) -> LookupTable:
    """Return a lookup table of every ``url`` referenced by a request."""
    return LookupTable(requested_files(requests).select("url"), ["url"])


def hash_requested_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Hash each requested file once, even if requested repeatedly. Other files are not opened."""
    return digest_files(requested_urls(requests).pick(files))


def verify_checksums(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the publisher's MD5s with those of the decompressed matrix and the stored sheet."""
    requests = requests.distinct()
    requested = requested_files(requests, expected="md5")
    joined = adaptive_skew_join(
        requested, hash_requested_files(requests, files), ["url"], "left"
    )
    observed = F.when(F.col("role") == "counts", F.col("unpacked.md5"))
    observed = observed.otherwise(F.col("stored.md5"))
    return joined.select(
        "run_id",
        "role",
        "url",
        "expected",
        observed.alias("observed"),
        pass_if(F.lower("expected") == observed).alias("status"),
    )


def verify_deliveries(requests: DataFrame, digests: DataFrame) -> DataFrame:
    """Join each request to its two files and set ``status`` to the first error, or PASS.

    Also adds each file's landing time, and the sizes and SHA-256s for the manifest. The sizes and
    hashes are null unless the status is PASS.
    """
    requested = requests.withColumn(
        "url", F.explode(F.array(*(f"{role}_url" for role in FILE_ROLES)))
    )
    file_info = F.when(
        F.isnotnull("stored"), F.struct("landed_at", "stored", "unpacked")
    )
    file_aggs = (
        F.max(F.when(F.expr(f"url = {role}_url"), file_info)).alias(role)
        for role in FILE_ROLES
    )
    joined = adaptive_skew_join(requested, digests, ["url"], "left")
    deliveries = joined.groupBy(*requests.columns).agg(*file_aggs)

    status = (
        F.when(F.isnull("counts"), "NO_COUNTS")
        .when(F.isnull("counts.unpacked"), "BAD_GZIP")
        .when(F.isnull("samples"), "NO_SAMPLES")
        .when(
            ~F.lower("counts_md5").eqNullSafe(F.col("counts.unpacked.md5")),
            "COUNTS_MISMATCH",
        )
        .when(
            ~F.lower("samples_md5").eqNullSafe(F.col("samples.stored.md5")),
            "SAMPLES_MISMATCH",
        )
        .otherwise("PASS")
    )
    digest_columns = {
        "compressed": "counts.stored",
        "counts": "counts.unpacked",
        "samples": "samples.stored",
    }
    return deliveries.withColumn("status", status).select(
        *requests.columns,
        *(F.col(f"{role}.landed_at").alias(f"{role}_landed_at") for role in FILE_ROLES),
        "status",
        *(
            F.when(is_pass(), F.col(digest_column)[field]).alias(f"{prefix}_{field}")
            for prefix, digest_column in digest_columns.items()
            for field in ("bytes", "sha256")
        ),
    )


def build_manifests(deliveries: DataFrame, retrieved_at: Column) -> DataFrame:
    """Build each verified delivery's provenance manifest, as indented JSON with sorted keys."""
    counts = F.struct(
        "compressed_bytes",
        "compressed_sha256",
        F.lower("counts_md5").alias("md5"),
        F.col("counts_bytes").alias("output_bytes"),
        F.lit(COUNTS_FILE).alias("output_filename"),
        F.col("counts_sha256").alias("sha256"),
        F.lit("gzip").alias("source_format"),
        F.col("counts_url").alias("url"),
    )
    samples = F.struct(
        F.col("samples_bytes").alias("bytes"),
        F.lit(SAMPLES_FILE).alias("filename"),
        F.lower("samples_md5").alias("md5"),
        F.col("samples_sha256").alias("sha256"),
        F.col("samples_url").alias("url"),
    )
    manifest = F.struct(
        "dataset",
        "pipeline_version",
        retrieved_at.alias("retrieved_at"),
        "run_id",
        F.struct(counts.alias("counts"), samples.alias("samples")).alias("sources"),
    )
    body = F.to_json(manifest, {**JSON_WRITE_OPTIONS, "pretty": "true"})
    return deliveries.where(is_pass()).select("run_id", body.alias("body"))


def build_run_records(manifests: DataFrame, loaded_at: Column) -> DataFrame:
    """Build a ``dim_run`` row from each manifest."""
    records = scan_manifests(manifests)
    return records.select("run_id", *SOURCE_FINGERPRINT, loaded_at.alias("loaded_at"))


def detect_source_changes(deliveries: DataFrame, warehouse: Star) -> DataFrame:
    """Set each delivery's ``action``: REJECT if unverified, SKIP if already loaded, else PROCESS.

    Content counts as loaded only if its run passes the quality gate, which is evaluated only for
    runs that match a delivery. ``matched_run_id`` is the latest matching run that passes.
    """
    key = list(SOURCE_FINGERPRINT)
    fingerprints = deliveries.where(is_pass()).select(*key).distinct()
    candidate_runs = checkpoint(
        adaptive_skew_join(warehouse.runs, fingerprints, key, "left_semi")
    )
    passing_metrics = run_tallies(warehouse.only(candidate_runs)).where(
        passes_all_checks()
    )
    valid_runs = candidate_runs.join(passing_metrics, "run_id", "left_semi")
    matches = first_per_group(valid_runs, key, [F.desc("loaded_at"), "run_id"])
    matches = matches.select(*key, F.col("run_id").alias("matched_run_id"))

    action = F.when(~is_pass(), "REJECT").when(F.isnotnull("matched_run_id"), "SKIP")
    return adaptive_skew_join(deliveries, matches, key, "left").select(
        *deliveries.columns,
        action.otherwise("PROCESS").alias("action"),
        "matched_run_id",
    )


def raw_digests(
    matrix_lines: DataFrame, sheet_lines: DataFrame, *extra_runs: DataFrame
) -> DataFrame:
    """Return the size and SHA-256 of each run's two raw files, treating missing files as empty."""
    file_digests = (
        digest_lines(lines).toDF("run_id", f"{role}_bytes", f"{role}_sha256")
        for role, lines in zip(FILE_ROLES, (matrix_lines, sheet_lines))
    )
    empty_file_defaults = {"bytes": F.lit(0), "sha256": F.sha2(F.lit(""), 256)}
    aggregations = (
        F.coalesce(F.max(f"{role}_{field}"), default).alias(f"{role}_{field}")
        for role in FILE_ROLES
        for field, default in empty_file_defaults.items()
    )
    extra_run_ids = (runs.select("run_id") for runs in extra_runs)
    return (
        union_by_name(*file_digests, *extra_run_ids)
        .groupBy("run_id")
        .agg(*aggregations)
    )


def raw_signatures(raw: RawLayer) -> DataFrame:
    """Return change-detection signatures for each run's file ``content`` and ``manifest``.

    Unlike a SHA-256, the content signature combines line hashes in any order, so the lines need
    no sort or shuffle.
    """
    line_hashes = (
        lines.selectExpr(
            "run_id",
            *(
                f"xxhash64({seed}, '{role}', line_no, line) AS h{seed}"
                for seed in (0, 1)
            ),
        )
        for role, lines in zip(FILE_ROLES, (raw.matrix_lines, raw.sheet_lines))
    )
    content_signature = F.expr(
        "concat_ws(' ', count(*), bit_xor(h0), bit_xor(h1)) AS content"
    )
    manifest_hash = F.when(is_json_object("body"), F.sha2("body", 256)).alias(
        "manifest"
    )
    signatures = union_by_name(*line_hashes).groupBy("run_id").agg(content_signature)
    return signatures.join(
        raw.manifests.select("run_id", manifest_hash), "run_id", "left"
    )


def raw_file_digests(directory: str, runs: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the exact bytes of both published files for each given run."""
    counts, samples = (
        digest_files(list_published_files(directory, runs, filename)).select(
            run_id_from_url(), F.col("stored.sha256").alias(f"{role}_sha256")
        )
        for role, filename in zip(FILE_ROLES, (COUNTS_FILE, SAMPLES_FILE))
    )
    run_ids = runs.select("run_id")
    return checkpoint(
        run_ids.join(counts, "run_id", "left").join(samples, "run_id", "left")
    )


def verify_raw_integrity(raw: RawLayer) -> DataFrame:
    """Recompute each raw file's checksum and compare it with the one in its manifest."""
    observed = raw_digests(raw.matrix_lines, raw.sheet_lines, raw.manifests)
    recorded = scan_manifests(raw.manifests).select(
        "run_id",
        *(F.col(f"{role}_sha256").alias(f"{role}_recorded") for role in FILE_ROLES),
    )
    file_structs = (
        F.struct(
            F.lit(role).alias("role"),
            F.col(f"{role}_bytes").alias("observed_bytes"),
            F.col(f"{role}_sha256").alias("observed_sha256"),
            F.col(f"{role}_recorded").alias("recorded_sha256"),
        )
        for role in FILE_ROLES
    )
    status = (
        F.when(F.isnull("recorded_sha256"), "UNRECORDED")
        .when(F.lower("recorded_sha256") == F.col("observed_sha256"), "MATCH")
        .otherwise("CHANGED")
    )
    joined = observed.join(recorded, "run_id", "left")
    return joined.select("run_id", F.inline(F.array(*file_structs))).withColumn(
        "status", status
    )
