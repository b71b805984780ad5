"""Parse count matrices and sample sheets from a DataFrame of numbered lines.

Each file has its own header, and library names are data, so fields are stored in arrays rather
than columns. This lets a single query plan read any number of files of any width.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.labels import (
    join_matching_names,
    parse_sample_id,
    strip_whitespace,
)
from exprlake.session import write_with_metrics, write_through
from exprlake.sources.files import read_file_lines, list_files

# Missing-value tokens written by spreadsheets, R and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

FIRST_LIBRARY_POSITION = 3

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_FIELD = r'(?<![^\t])"([^\t]*)"(?![^\t])'
_LINES_PER_SALT = 256
_MAX_SALTS = 16_384


@dataclass(frozen=True)
class Dialect:
    """Column names and missing-value conventions of submitted files."""

    gene_column: str = "EntrezGeneID"
    length_column: str = "Length"
    file_column: str = "FileName"
    sample_column: str = "SampleName"
    cell_type_column: str = "CellType"
    status_column: str = "Status"
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    missing_label: str | None = "nan"

    @property
    def sheet_columns(self) -> dict[str, str]:
        """Mapping of output column names to the required sample sheet header names."""
        return {
            "file_name": self.file_column,
            "sample_name": self.sample_column,
            "cell_type": self.cell_type_column,
            "status": self.status_column,
        }

    def value(self, field: Column) -> Column:
        """Return the field, or null if it is a missing-value token."""
        return F.when(~field.isin(*self.missing_tokens), field)


def _has_content() -> Column:
    line = F.col("line")
    is_bom_only = (F.col("line_no") == 1) & line.isin(
        _BYTE_ORDER_MARK, _BYTE_ORDER_MARK + "\r"
    )
    return ~line.isin("", "\r") & ~is_bom_only


def _split_fields(line_no: Column, line: Column) -> Column:
    bom_length = ((line_no == 1) & line.startswith(_BYTE_ORDER_MARK)).cast("int")
    text = line.substr(
        1 + bom_length, F.length(line) - bom_length - line.endswith("\r").cast("int")
    )
    unquoted = F.when(line.contains('"'), F.regexp_replace(text, _QUOTED_FIELD, "$1"))
    return F.split(unquoted.otherwise(text), "\t")


def _slice_fields(array_col: str, start: int) -> Column:
    """Slice an array of fields from 1-based position ``start`` through the header width."""
    return F.slice(array_col, start, F.greatest(F.col("width") - start + 1, F.lit(0)))


@dataclass(frozen=True)
class TsvFiles:
    """A collection of tab-separated files, identified by the ``key`` column.

    ``files`` has one row per file with at least one line, with its data row count (``height``)
    and ``unreadable`` line count. ``headers`` is the subset with non-blank content, and adds the
    header's column ``names`` and column count (``width``).
    """

    lines: DataFrame
    files: DataFrame
    headers: DataFrame
    key: str
    dialect: Dialect

    @classmethod
    def of(
        cls, lines: DataFrame, key: str = "run_id", dialect: Dialect = Dialect()
    ) -> Self:
        """Detect headers in a DataFrame of ``key``, ``line_no`` and ``line``, without sorting it.

        First lines are captured during aggregation as part of the grouping key. A second scan, up
        to the highest header line number, runs only if some file starts with blank lines.
        """
        content_line_no = F.when(_has_content(), F.col("line_no"))
        first_line = F.when(content_line_no == 1, F.col("line")).alias("header")
        partial_stats = lines.where(F.isnotnull(key)).groupBy(key, first_line)
        partial_stats = partial_stats.agg(
            F.min(content_line_no).alias("header_line"),
            F.max(content_line_no).alias("last_line"),
            F.count(content_line_no).alias("filled"),
            F.count_if(F.isnull("line")).alias("unreadable"),
        )
        files = partial_stats.groupBy(key).agg(
            F.min("header_line").alias("header_line"),
            F.max("last_line").alias("last_line"),
            (F.sum("filled") - 1).alias("height"),
            F.sum("unreadable").alias("unreadable"),
            F.max("header").alias("header"),
        )
        has_leading_blanks = F.col("header_line") != 1
        files, metrics = write_with_metrics(
            write_through,
            files,
            last=F.max(F.when(has_leading_blanks, files.header_line)),
        )
        if metrics["last"] is not None:
            candidates = lines.select(
                key, F.col("line_no").alias("header_line"), "line"
            )
            candidates = candidates.where(
                has_leading_blanks & (F.col("header_line") <= metrics["last"])
            )
            files = files.join(candidates, [key, "header_line"], "left")
            files = files.withColumn("header", F.coalesce("line", "header"))
            files = write_through(files.drop("line"))
        headers = files.where(F.isnotnull("header_line"))
        headers = headers.withColumn(
            "names", _split_fields(F.col("header_line"), F.col("header"))
        )
        return cls(
            lines, files, headers.withColumn("width", F.size("names")), key, dialect
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, dialect: Dialect = Dialect()
    ) -> Self:
        """Read every plain or gzip file under a folder, keyed by ``url``."""
        return cls.of(read_file_lines(list_files(spark, folder)), "url", dialect)

    def having(self, condition: Column) -> Self:
        """Filter to the files whose header satisfies a condition."""
        return replace(self, headers=self.headers.where(condition))

    def only(self, files: DataFrame) -> Self:
        """Filter to the files whose key appears in ``files``."""
        return replace(self, headers=self.headers.join(files, self.key, "left_semi"))

    def file_by_file(self) -> Self:
        """Hint a sort-merge join so that :meth:`rows` is ordered by key within each partition."""
        return replace(self, headers=self.headers.hint("merge"))

    def rows(self, *header_cols: Column | str) -> DataFrame:
        """Return each data row's ``line_no``, ``line`` and ``fields``, with the header's ``width``.

        The header join is salted by block of lines, so parallelism scales with file length and
        small files incur no extra replication.
        """
        max_salt = F.least(
            F.floor(F.col("last_line") / _LINES_PER_SALT), F.lit(_MAX_SALTS - 1)
        )
        headers = self.headers.select(
            self.key, "header_line", "last_line", "width", *header_cols
        )
        headers = headers.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
        return (
            self.lines.where(_has_content())
            .withColumn(
                "salt", F.pmod(F.floor(F.col("line_no") / _LINES_PER_SALT), _MAX_SALTS)
            )
            .join(headers, [self.key, "salt"])
            .where(F.col("line_no") > F.col("header_line"))
            .withColumn("fields", _split_fields(F.col("line_no"), F.col("line")))
            .drop("salt", "header_line", "last_line")
        )


class CountMatrices(TsvFiles):
    """Count matrices: a gene ID, a gene length, then one column of counts per library."""

    def leading_columns_ok(self) -> Column:
        """Check whether a header starts with the gene and length columns."""
        expected = [self.dialect.gene_column, self.dialect.length_column]
        return F.slice("names", 1, len(expected)) == F.lit(expected)

    def recognised(self) -> Self:
        """Filter to the matrices whose header starts with the gene and length columns."""
        return self.having(self.leading_columns_ok())

    def libraries(self, *header_cols: str) -> DataFrame:
        """Return the ``position``, ``library_name`` and ``sample_id`` of every library column."""
        library_names = F.posexplode(
            _slice_fields("names", FIRST_LIBRARY_POSITION)
        ).alias("index", "library_name")
        return self.headers.select(self.key, *header_cols, library_names).select(
            self.key,
            *header_cols,
            (F.col("index") + FIRST_LIBRARY_POSITION).alias("position"),
            "library_name",
            parse_sample_id("library_name").alias("sample_id"),
        )

    def gene_rows(self) -> DataFrame:
        """Return the data rows with ``gene_text``, ``length_text`` and the header's ``names``."""
        gene_length = F.when(F.col("width") >= 2, F.get("fields", 1))
        return self.rows("names").withColumns(
            {
                "gene_text": self.dialect.value(F.get("fields", 0)),
                "length_text": self.dialect.value(gene_length),
            }
        )

    def wide(self) -> DataFrame:
        """Return one row per matrix row, with ``counts`` as a string array in header order."""
        counts = F.transform(
            _slice_fields("names", FIRST_LIBRARY_POSITION),
            lambda _, index: self.dialect.value(
                F.get("fields", index + FIRST_LIBRARY_POSITION - 1)
            ),
        )
        return self.gene_rows().select(
            self.key,
            "line_no",
            "gene_text",
            "length_text",
            counts.alias("counts"),
            F.size("fields").alias("field_count"),
        )

    def unpivot(self, gene_rows: DataFrame, *id_cols: str) -> DataFrame:
        """Unpivot to ``position``, ``library_name`` and ``count_text`` per gene row and library.

        Short rows are padded with nulls, and fields beyond the header width are dropped.
        """
        name_value_pairs = F.arrays_zip(
            _slice_fields("names", FIRST_LIBRARY_POSITION).alias("name"),
            _slice_fields("fields", FIRST_LIBRARY_POSITION).alias("field"),
        )
        cells = gene_rows.select(
            self.key, *id_cols, F.posexplode(name_value_pairs).alias("index", "cell")
        )
        return cells.select(
            self.key,
            *id_cols,
            (F.col("index") + FIRST_LIBRARY_POSITION).alias("position"),
            F.col("cell.name").alias("library_name"),
            self.dialect.value(F.col("cell.field")).alias("count_text"),
        )


class SampleSheets(TsvFiles):
    """Sample sheets: one row per sample. Columns may be in any order, and extras are allowed."""

    def missing_columns(self) -> Column:
        """Return the required columns missing from a header as a sorted, comma-separated string."""
        required = self.dialect.sheet_columns.values()
        return join_matching_names(
            {name: ~F.array_contains("names", name) for name in required}
        )

    def recognised(self) -> Self:
        """Filter to the sheets that have all required columns."""
        return self.having(self.missing_columns() == "")

    def sample_rows(self) -> DataFrame:
        """Return rows with raw ``file_name``, ``sample_name``, ``cell_type`` and ``status``."""
        columns = self.dialect.sheet_columns
        column_indexes = (
            (F.array_position("names", header_name) - 1).cast("int").alias(name)
            for name, header_name in columns.items()
        )
        return self.rows(*column_indexes).withColumns(
            {name: self.dialect.value(F.get("fields", name)) for name in columns}
        )

    def records(self) -> DataFrame:
        """Return each sheet row's key, ``line_no`` and required columns."""
        return self.sample_rows().select(
            self.key, "line_no", *self.dialect.sheet_columns
        )

    def label(self, column: str) -> Column:
        """A field of :meth:`sample_rows` stripped, or the missing label."""
        return F.coalesce(strip_whitespace(column), F.lit(self.dialect.missing_label))
