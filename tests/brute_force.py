"""Pure-Python reference implementation of delivery processing, used to verify the Spark jobs."""

import gzip
import re
import zlib
from fractions import Fraction

from exprlake.sources.tsv import MISSING_TOKENS

REQUIRED_COLUMNS = ("FileName", "SampleName", "CellType", "Status")
NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def try_decompress(content: bytes | None) -> bytes | None:
    """Decompress gzip content, or return None if it is missing, empty or corrupt."""
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def parse(data: bytes | None) -> tuple[list[str], list[list]] | None:
    """Parse a TSV into a header and rows padded to its width, with None for missing fields."""
    try:
        lines = [
            line.removesuffix("\r") for line in data.decode("utf-8-sig").split("\n")
        ]
    except (AttributeError, UnicodeDecodeError):
        return None
    records = [
        [re.sub(r'(?s)^"(.*)"\Z', r"\1", f) for f in line.split("\t")]
        for line in lines
        if line
    ]
    header, *rows = records or [[]]
    padded = (row + [""] * (len(header) - len(row)) for row in rows)
    return header, [
        [None if field in MISSING_TOKENS else field for field in row] for row in padded
    ]


def number(text: str | None) -> Fraction | None:
    """Parse a field as an exact number; return None if non-numeric or its magnitude is >= 2^63."""
    if text is None or not NUMBER_PATTERN.fullmatch(text):
        return None
    value = Fraction(text)
    return value if abs(value) < 2**63 else None


def is_whole_number(text: str | None) -> bool:
    """Return whether a field is a number with no fractional part."""
    return number(text) is not None and number(text).denominator == 1


def sample_ids(header: list[str]) -> list[str]:
    """Derive the sample ID from each library name in a matrix header."""
    return [name.partition("_")[0].replace("-", ".") for name in header[2:]]


def is_valid_matrix(header: list[str], rows: list[list]) -> bool:
    """Return whether a matrix passes every check that does not involve its sample sheet."""
    if header[:2] != ["EntrezGeneID", "Length"] or {len(row) for row in rows} != {
        len(header)
    }:
        return False
    return (
        len({number(row[0]) for row in rows} - {None}) == len(rows)
        and len(set(sample_ids(header))) == len(header) - 2 > 0
        and all((number(row[1]) or 0) > 0 for row in rows)
        and all(
            is_whole_number(field) and number(field) >= 0
            for row in rows
            for field in row[2:]
        )
    )


def source_rows(table_name: str, data: bytes) -> list[tuple]:
    """Return the warehouse table rows expected from a file, excluding run ID and timestamp."""

    def to_int(text: str | None) -> int | None:
        return None if number(text) is None else int(number(text))

    header, rows = parse(data)
    if table_name == "dim_sample" and set(REQUIRED_COLUMNS) <= set(header):
        records = (
            [row[header.index(name)] for name in REQUIRED_COLUMNS] for row in rows
        )
        cleaned = (
            (file, *((x or "nan").strip() for x in labels)) for file, *labels in records
        )
        return [
            (name, f, a.lower(), b.lower(), f"{a}.{b}".lower())
            for f, name, a, b in cleaned
        ]
    if table_name == "dim_sample" or header[:2] != ["EntrezGeneID", "Length"]:
        return []
    if table_name == "dim_gene":
        return [(to_int(row[0]), to_int(row[1])) for row in rows]
    libraries = list(zip(sample_ids(header), header[2:]))
    return [
        (to_int(row[0]), *library, to_int(n))
        for row in rows
        for library, n in zip(libraries, row[2:])
    ]


def process_delivery(counts: bytes, samples: bytes) -> tuple:
    """Return (outcome, genes, samples, cells, total, groups, failures) for a verified delivery."""
    null_metrics = (None,) * 6
    matrix, sheet = parse(counts), parse(samples)
    if not (
        matrix
        and sheet
        and is_valid_matrix(*matrix)
        and set(REQUIRED_COLUMNS) <= set(sheet[0])
    ):
        return "VALIDATION_FAILED", *null_metrics
    header, rows = matrix
    records = [
        [row[sheet[0].index(name)] for name in REQUIRED_COLUMNS] for row in sheet[1]
    ]
    has_extra_fields = any(len(row) > len(sheet[0]) for row in sheet[1])
    if has_extra_fields or any(None in record for record in records):
        return "VALIDATION_FAILED", *null_metrics
    if sorted(record[1].strip() for record in records) != sorted(sample_ids(header)):
        return "VALIDATION_FAILED", *null_metrics
    if len({int(number(row[0])) for row in rows}) < len(rows):
        return "LOAD_FAILED", *null_metrics

    failures = int(any(number(row[1]) < 1 for row in rows))
    values = [int(number(field)) for row in rows for field in row[2:]]
    groups = {
        f"{cell_type.strip()}.{status.strip()}".lower()
        for *_, cell_type, status in records
    }
    metrics = len(rows), len(records), len(values), sum(values), len(groups), failures
    return "QUALITY_FAILED" if failures else "REPORTED", *metrics
