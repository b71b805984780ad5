"""Tests for reading landed files from tables and folders."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from exprlake.operators.provenance import find_duplicate_files, fingerprint_files
from exprlake.operators.raw_checks import library_totals
from exprlake.sources.documents import scan_manifest_folder
from exprlake.sources.files import (
    CHUNK_BYTES,
    read_file_lines,
    list_files,
    find_unreadable_files,
)
from exprlake.sources.tsv import Dialect, CountMatrices, SampleSheets
from exprlake.storage import write_atomically
from tests.builders import (
    MATRIX,
    SHEET,
    at,
    rows_by_key,
    make_manifest,
    md5,
    sorted_rows,
    snapshot_mtimes,
    table,
)

GZIPPED = gzip.compress(b"abc")

# Synthetic, intentionally corrupt gzip files.
UNREADABLE = {
    "empty.gz": b"",
    "cut.gz": GZIPPED[:-3],
    "checksum.gz": GZIPPED[:-8] + b"\0\0\0\0" + GZIPPED[-4:],
    "plain.gz": b"abc",
    "trailing.gz": GZIPPED + b"x",
    "second member cut.gz": GZIPPED + GZIPPED[:12],
}


def _write_files(out: str, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        Path(out, name).parent.mkdir(parents=True, exist_ok=True)
        Path(out, name).write_bytes(content)
    return out


def _with_basename(df):
    return df.withColumn("url", F.substring_index("url", "/", -1))


def test_fingerprints_files_in_folder(spark, out):
    multi_member = gzip.compress(b"a", 1) + gzip.compress(b"") + gzip.compress(b"bc", 9)
    files = {
        **UNREADABLE,
        "_a.txt": b"abc",
        "deep/er/b%20.gz": multi_member,
        "c.GZ": GZIPPED,
        "nil": b"",
    }
    actual = rows_by_key(
        _with_basename(fingerprint_files(list_files(spark, _write_files(out, files)))),
        "url",
    )

    assert len(actual) == len(files)
    assert {name for name, row in actual.items() if not row.readable} == set(UNREADABLE)
    for name, content in UNREADABLE.items():
        assert actual[name][2:] == (
            None,
            None,
            None,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
    abc_fingerprint = (3, md5(b"abc"), hashlib.sha256(b"abc").hexdigest())
    assert actual["_a.txt"][2:] == (*abc_fingerprint, None, None)
    assert actual["b%20.gz"][2:5] == abc_fingerprint
    assert (actual["c.GZ"].md5, actual["nil"].md5) == (md5(GZIPPED), md5(b""))


def test_lines_are_not_split_at_chunk_boundaries(spark, out):
    rng = random.Random(2)
    expected = ["é" * rng.randrange(90) + str(rng.random()) for _ in range(40_000)]
    expected[500:500] = ["", "β" * CHUNK_BYTES, "\r"]
    data = "\n".join(expected).encode()
    folder = _write_files(
        out, {"a.gz": gzip.compress(data), "b": data + b"\n", "c": data + b"\xff"}
    )
    lines_df = _with_basename(read_file_lines(list_files(spark, folder)))

    for name in ("a.gz", "b"):
        file_lines_df = lines_df.where(F.col("url") == name).select("line_no", "line")
        assert sorted(sorted_rows(file_lines_df)) == list(enumerate(expected, start=1))
    assert sorted_rows(lines_df.where("url = 'c'")) == [("c", None, None)]


def test_gzip_matrix_scan_skips_and_reports_unreadable_files(spark, out):
    malformed = b'x\ty\t"p"\tp\n1\t1\t-3\t2.5\n2\t1\t1e1\n'
    files = {
        "a.gz": gzip.compress(MATRIX.encode()),
        "b.gz": gzip.compress(malformed),
        **UNREADABLE,
    }
    matrices = CountMatrices.in_folder(
        spark, _write_files(out, {**files, "c.gz": gzip.compress(b"x\ty\tz")})
    )

    assert sorted_rows(_with_basename(library_totals(matrices))) == [
        ("a.gz", 3, "A-1_fc", 2, 2, 13),
        ("a.gz", 4, "B-2_fc", 2, 2, 15),
        ("b.gz", 3, "p", 2, 2, 7),
        ("b.gz", 4, "p", 2, 0, 0),
        ("c.gz", 3, "z", 0, 0, 0),
    ]
    unreadable_df = find_unreadable_files(list_files(spark, out))
    assert set(rows_by_key(_with_basename(unreadable_df), "url")) == set(UNREADABLE)


def test_reads_matrices_with_custom_missing_tokens(spark, out):
    files = {
        "a": '\ufeff\r\nid\tlen\tx\ty\r\n"1"\t?\tNA\t"\r\r\n\n007\t 2\n'.encode(),
        "b": b"id\n5\t6\t7\n",
    }
    matrices = CountMatrices.in_folder(
        spark, _write_files(out, files), Dialect(missing_tokens=("?",))
    )
    assert sorted_rows(_with_basename(matrices.wide())) == [
        ("a", 3, "1", None, ["NA", '"\r'], 4),
        ("a", 5, "007", " 2", [None, None], 2),
        ("b", 2, "5", None, [], 3),
    ]


def test_reads_sample_sheets_with_different_headers(spark, out):
    files = {
        "a": SHEET.encode(),
        "b": b"Status\tnote\tSampleName\tStatus\n NA\tx\t001\tlater\n",
    }
    assert sorted_rows(
        _with_basename(
            SampleSheets.in_folder(spark, _write_files(out, files)).records()
        )
    ) == [
        ("a", 2, "a.fq", "A.1", "Glial", "control"),
        ("a", 3, "b.fq", "B.2", "glial", "fasted"),
        ("b", 2, None, "001", None, " NA"),
    ]


def test_scans_manifest_folder(spark, out):
    files = {
        "r/a.json": make_manifest().encode(),
        "b.json": b"{",
        "c.json": b"\xff",
        "d.txt": b"{}",
    }
    manifests_df = _with_basename(scan_manifest_folder(spark, _write_files(out, files)))
    assert sorted_rows(manifests_df, "url", "readable", "dataset") == [
        ("a.json", True, "study"),
        ("b.json", False, None),
        ("c.json", False, None),
    ]


def test_detects_duplicates_regardless_of_compression(spark):
    rows = [("z", at(0), b"abc"), ("a.gz", at(1), GZIPPED), ("other", at(0), b"abc\n")]
    rows += [
        ("f", at(0), b""),
        ("e.gz", at(0), gzip.compress(b"")),
        ("bad.gz", at(0), b""),
    ]
    duplicates_df = find_duplicate_files(table(spark, "source_files", rows))
    assert sorted_rows(duplicates_df) == [
        ("a.gz", "z", 2),
        ("e.gz", "e.gz", 2),
        ("f", "e.gz", 2),
        ("z", "z", 2),
    ]


def test_failed_atomic_write_preserves_existing_file(out):
    def failing_chunks():
        yield b"half"
        raise OSError("disk lost")

    write_atomically(out, "run/file", [b"whole"])
    with pytest.raises(OSError, match="disk lost"):
        write_atomically(out, "run/file", failing_chunks())
    assert list(snapshot_mtimes(out)) == ["run/file"]
    assert Path(out, "run/file").read_bytes() == b"whole"
