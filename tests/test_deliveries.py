"""Tests for queries over landed files.

SQL cannot decompress or parse these files, so expected results are computed in plain Python.
"""

import hashlib
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from exprlake import skew
from exprlake.operators.provenance import FILE_ROLES, verify_checksums
from exprlake.queries import deliveries, streams
from exprlake.queries.warehouse_sql import QUALITY_GATE
from tests.brute_force import (
    is_valid_matrix,
    is_whole_number,
    number,
    parse,
    process_delivery,
    source_rows,
    try_decompress,
)
from tests.builders import at, rows_by_key, delivery, md5, sorted_rows, table
from tests.comparison import connect


@pytest.fixture(scope="module")
def files(tables) -> dict[str, dict]:
    rows = pq.read_table(f"{tables}/source_files.parquet").to_pylist()
    for row in rows:
        row["data"] = (
            try_decompress(row["content"])
            if row["url"].endswith(".gz")
            else row["content"]
        )
    return {row["url"]: row for row in rows}


@pytest.fixture(scope="module")
def requests(tables, files) -> list[dict]:
    rows = pq.read_table(f"{tables}/source_requests.parquet").to_pylist()
    for row in rows:
        row["stored"] = files.get(row["counts_url"], {}).get("content")
        row["counts"] = try_decompress(row["stored"])
        row["samples"] = files.get(row["samples_url"], {}).get("content")
        failures = {
            "NO_COUNTS": row["stored"] is None,
            "BAD_GZIP": row["counts"] is None,
            "NO_SAMPLES": row["samples"] is None,
            "COUNTS_MISMATCH": not _checksum_matches(row, "counts"),
            "SAMPLES_MISMATCH": not _checksum_matches(row, "samples"),
        }
        row["status"] = next(filter(failures.get, failures), "PASS")
    return list({row["run_id"]: row for row in rows}.values())


def _checksum_matches(request: dict, role: str) -> bool:
    expected = (request[f"{role}_md5"] or "").lower()
    return request[role] is not None and md5(request[role]) == expected


def _size_and_sha256(data: bytes | None) -> tuple:
    return (
        (None, None) if data is None else (len(data), hashlib.sha256(data).hexdigest())
    )


def _assert_rows(result, expected) -> None:
    assert sorted_rows(result) == sorted(expected, key=repr)


def test_fingerprint_files(spark, tables, files):
    def expected_row(url, content, data, **_):
        size, sha256 = _size_and_sha256(data)
        compressed = _size_and_sha256(content if url.endswith(".gz") else None)
        return url, data is not None, size, sha256 and md5(data), sha256, *compressed

    _assert_rows(
        deliveries.fingerprint_files(spark, tables),
        (expected_row(**f) for f in files.values()),
    )


def test_verify_checksums(spark, tables, requests):
    def expected_row(request, role):
        observed_md5 = None if request[role] is None else md5(request[role])
        status = "PASS" if _checksum_matches(request, role) else "FAIL"
        url = request[f"{role}_url"]
        expected_md5 = request[f"{role}_md5"]
        return request["run_id"], role, url, expected_md5, observed_md5, status

    expected = (
        expected_row(request, role)
        for request in requests
        for role in ("counts", "samples")
    )
    _assert_rows(deliveries.verify_checksums(spark, tables), expected)


def test_ingest_sources(spark, tables, requests):
    def expected_row(r):
        contents = (
            r[key] if r["status"] == "PASS" else None
            for key in ("stored", "counts", "samples")
        )
        values = (value for content in contents for value in _size_and_sha256(content))
        return r["run_id"], r["dataset"], r["pipeline_version"], r["status"], *values

    _assert_rows(deliveries.ingest_sources(spark, tables), map(expected_row, requests))


def test_build_manifest(spark, tables, requests):
    manifests = {
        run_id: json.loads(body)
        for run_id, body in sorted_rows(deliveries.build_manifest(spark, tables))
    }
    passing = [request for request in requests if request["status"] == "PASS"]
    assert len(manifests) == len(passing)
    for request in passing:
        counts, samples = manifests[request["run_id"]]["sources"].values()
        assert list(counts) == sorted(counts) and counts["md5"] == md5(
            request["counts"]
        )
        assert (counts["output_bytes"], counts["sha256"]) == _size_and_sha256(
            request["counts"]
        )
        assert (samples["bytes"], samples["sha256"]) == _size_and_sha256(
            request["samples"]
        )


def test_sources_to_report(spark, tables, requests):
    def expected_row(r):
        if r["status"] != "PASS":
            return r["run_id"], r["dataset"], "INGEST_FAILED", *(None,) * 6
        return r["run_id"], r["dataset"], *process_delivery(r["counts"], r["samples"])

    _assert_rows(
        deliveries.sources_to_report(spark, tables), map(expected_row, requests)
    )


def test_changed_sources(spark, tables, requests):
    passing_runs_sql = (
        f"FROM dim_run JOIN ({QUALITY_GATE}) USING (run_id) WHERE status = 'PASS'"
    )
    with connect(tables) as conn:
        runs = conn.sql(
            f"{passing_runs_sql} ORDER BY loaded_at, run_id DESC"
        ).fetchall()
    loaded_runs = {run[1:5]: run[0] for run in runs}

    def expected_action(r):
        if r["status"] != "PASS":
            return "REJECT", None, 0
        digests = _size_and_sha256(r["counts"])[1], _size_and_sha256(r["samples"])[1]
        if matched_run_id := loaded_runs.get(
            (r["dataset"], r["pipeline_version"], *digests)
        ):
            return "SKIP", matched_run_id, 0
        return "PROCESS", None, process_delivery(r["counts"], r["samples"])[3] or 0

    expected = [(r["run_id"], r["dataset"], *expected_action(r)) for r in requests]
    assert {row[2] for row in expected} == {"REJECT", "SKIP", "PROCESS"}
    _assert_rows(deliveries.load_changed_sources(spark, tables), expected)
    dry_run_df = deliveries.changed_sources(spark, tables).drop(
        "status", "counts_bytes"
    )
    _assert_rows(dry_run_df, (row[:-1] for row in expected))


def test_library_totals(spark, tables, files):
    expected = []
    for url, file in files.items():
        header, rows = (url.endswith(".gz") and parse(file["data"])) or ([], [])
        for index in range(2, len(header)):
            counts = [
                int(number(row[index])) for row in rows if is_whole_number(row[index])
            ]
            expected.append(
                (url, index + 1, header[index], len(rows), len(counts), sum(counts))
            )
    _assert_rows(deliveries.scan_gzip_matrix(spark, tables), expected)


def test_unreadable_source_files(spark, tables, files):
    expected = [(url,) for url, file in files.items() if parse(file["data"]) is None]
    _assert_rows(deliveries.unreadable_source_files(spark, tables), expected)


def test_duplicate_source_files(spark, tables, files):
    urls_by_content = defaultdict(list)
    for file in sorted(
        files.values(), key=lambda file: (file["landed_at"], file["url"])
    ):
        urls_by_content[file["data"]].append(file["url"])
    urls_by_content.pop(None)
    expected = [
        (url, urls[0], len(urls))
        for urls in urls_by_content.values()
        for url in urls
        if urls[1:]
    ]
    _assert_rows(deliveries.duplicate_source_files(spark, tables), expected)


def test_stream_ingest_sources(spark, tables, requests, files):
    def expected_status(r):
        landing_times = [
            files[url]["landed_at"]
            for url in (r["counts_url"], r["samples_url"])
            if url in files
        ]
        if len(landing_times) < 2:
            return "WAITING", None
        return "PASS" if r["status"] == "PASS" else "FAIL", max(
            r["requested_at"], *landing_times
        )

    expected = ((r["run_id"], r["dataset"], *expected_status(r)) for r in requests)
    _assert_rows(streams.stream_ingest_sources(spark, tables), expected)


def test_stream_curate_matrices(spark, tables, files):
    def expected_status(matrix):
        if not (matrix and is_valid_matrix(*matrix)):
            return "INVALID" if matrix else "UNREADABLE", 0, 0
        values = [int(number(field)) for row in matrix[1] for field in row[2:]]
        return "CURATED", len(values), sum(values)

    expected = (
        (url, *expected_status(parse(f["data"])))
        for url, f in files.items()
        if url.endswith(".gz")
    )
    _assert_rows(streams.stream_curate_matrices(spark, tables), expected)


def test_curate_file_pairs(spark, tables, files, requests):
    def read_decompressed(url: str) -> bytes | None:
        content = files.get(url, {}).get("content")
        return (
            try_decompress(content)
            if (content or b"").startswith(b"\x1f\x8b")
            else content
        )

    actual = rows_by_key(deliveries.curate_file_pairs(spark, tables))
    assert len(actual) == len(requests)
    for request in requests:
        row, pair = actual[request["run_id"]], [
            read_decompressed(request[f"{role}_url"]) for role in FILE_ROLES
        ]
        if None in map(parse, pair):
            assert row[1:] == ("UNREADABLE", *[None] * 8)
        elif process_delivery(*pair)[0] == "VALIDATION_FAILED":
            assert (
                row.status == "INVALID"
                and row.failed_rule is not None
                and not any(row[4:])
            )
        else:
            header, rows = parse(pair[0])
            values = [number(field) for fields in rows for field in fields[2:]]
            stats = len(rows), len(header) - 2, len(values), sum(values)
            digests = (hashlib.sha256(data).hexdigest() for data in pair)
            assert row[1:] == ("CURATED", None, None, *stats, *digests)


def test_reconcile_with_sources(spark, tables, files):
    url_by_digest = {
        hashlib.sha256(file["data"]).hexdigest(): url
        for url, file in sorted(files.items(), reverse=True)
        if parse(file["data"])
    }
    runs = pq.read_table(f"{tables}/dim_run.parquet").to_pylist()
    expected = []
    for table_name in ("dim_gene", "dim_sample", "fact_expression"):
        rows_by_run = defaultdict(Counter)
        for row in pq.read_table(f"{tables}/{table_name}.parquet").to_pylist():
            row.pop("written_at", None)
            rows_by_run[row.pop("run_id")][tuple(row.values())] += 1
        for run in runs:
            digest = run[
                "samples_sha256" if table_name == "dim_sample" else "counts_sha256"
            ]
            url, target = (
                url_by_digest.get((digest or "").lower()),
                rows_by_run[run["run_id"]],
            )
            outcome = (None, None, None, "NO_SOURCE")
            if url:
                source = Counter(source_rows(table_name, files[url]["data"]))
                counts = (
                    rows.total() for rows in (source, source - target, target - source)
                )
                outcome = (*counts, "MATCH" if source == target else "DIFFERS")
            expected.append((run["run_id"], table_name, url, target.total(), *outcome))
    assert sorted_rows(deliveries.reconcile_with_sources(spark, tables)) == sorted(
        expected, key=repr
    )


def test_unrequested_files_are_not_opened(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    request, landed_files = delivery("a")
    landed_files.append(("file:/absent/file", at(0), None))
    inputs = table(spark, "source_requests", [request]), table(
        spark, "source_files", landed_files
    )
    assert sorted_rows(verify_checksums(*inputs), "status") == [("PASS",)] * 2
