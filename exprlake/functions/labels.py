"""Column expressions for sample labels, library names and check statuses."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_sample_id(library_name: Column | str) -> Column:
    """Extract the sample id from a library name, e.g. ``AB.1`` from ``AB-1_FC7_L002``."""
    return F.replace(F.substring_index(library_name, "_", 1), F.lit("-"), F.lit("."))


def parse_flowcell(library_name: Column | str) -> Column:
    """Extract the flowcell from ``sample_flowcell_barcode_lane_read``; null for fewer parts."""
    parts = F.split(library_name, "_")
    return F.when(F.size(parts) >= 5, F.get(parts, 1))


def group_name(cell_type: Column | str, status: Column | str) -> Column:
    """Build the biological group name ``<cell_type>.<status>``; null if either label is null."""
    return F.concat(cell_type, F.lit("."), status)


def run_file_path(file_name: str, sha256_col: str | None = None) -> Column:
    """Build the relative path of a run's file, URL-encoding the run id to keep the path safe.

    If ``sha256_col`` is given, the path includes the hash so each file version has a unique path.
    """
    version_parts = (
        (F.lit("/sha256="), F.url_encode(F.lower(sha256_col))) if sha256_col else ()
    )
    return F.concat(
        F.lit("run_id="), F.url_encode("run_id"), *version_parts, F.lit(f"/{file_name}")
    )


def pass_if(condition: Column) -> Column:
    """Return ``PASS`` if the condition is true, and ``FAIL`` if it is false or null."""
    return F.when(condition, "PASS").otherwise("FAIL")


def is_pass(status_col: str = "status") -> Column:
    """Check whether the status is exactly ``PASS``. Never returns null."""
    return F.col(status_col).eqNullSafe("PASS")


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
