"""Exact numeric parsing and aggregation.

No built-in cast is exact enough for raw fields: ``bigint`` rejects ``4.0``, ``double`` loses
precision above 2^53 and accepts ``5d``, and ``decimal`` rounds ``1e-30`` to an integer. Anything
other than a plain integer is therefore split into significant digits and a decimal point position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_INTEGER_PATTERN = "[0-9]{1,18}+"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_PARSE_STEPS = (
    (rf"$text RLIKE r'\A{PLAIN_INTEGER_PATTERN}\z' AS _plain",),
    (
        f"if(NOT _plain AND $text RLIKE r'{_NUMBER_PATTERN}', translate($text, 'E +', 'e'), NULL) AS _other",
    ),
    ("trim(LEADING '-' FROM substring_index(_other, 'e', 1)) AS _mantissa",),
    (
        "btrim(replace(_mantissa, '.'), '0') AS _digits",
        """length(trim(LEADING '0' FROM replace(_mantissa, '.')))
           - length(split_part(_mantissa, '.', 2))
           + if(contains(_other, 'e'), double(substring_index(_other, 'e', -1)), 0) AS _point""",
    ),
    (
        """CASE WHEN _plain THEN bigint($text)
                WHEN _digits = '' OR _point <= 0 THEN 0
                WHEN _point <= 19 THEN try_cast(rpad(_digits, int(_point), '0') AS bigint)
           END AS _size""",
    ),
    (
        """CASE WHEN _size IS NULL THEN NULL
                WHEN _plain THEN least(_size, 1)
                WHEN _digits = '' THEN 0
                ELSE if(startswith(_other, '-'), -1, 1)
           END AS _sign""",
        "_size IS NOT NULL AND (_plain OR _digits = '' OR length(_digits) <= _point) AS _whole",
    ),
)
_PARSED_NUMBER_EXPR = """struct(
    _sign * _size AS value, _sign AS sign, _whole AS whole,
    if(_whole, string(_sign * _size), _sign || ' ' || _digits || ' ' || _point) AS exact)"""
_HELPER_COLUMNS = (
    "_plain",
    "_other",
    "_mantissa",
    "_digits",
    "_point",
    "_size",
    "_sign",
    "_whole",
)


def with_parsed_number(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` as a number with magnitude below 2^63 into the struct ``output_col``.

    The struct has these fields:

    - ``value``: the number truncated toward zero, or null if the text is invalid or out of range;
    - ``sign``: -1, 0 or 1, before truncation; null when ``value`` is null;
    - ``whole``: whether the text is a valid number with no fractional part; never null;
    - ``exact``: a canonical string for exact equality comparisons; null when ``value`` is null.

    Each step is a separate projection so that it is evaluated once. Use the result in conditional
    aggregates rather than filters: predicate pushdown would re-evaluate the steps many times.
    """
    for step in _PARSE_STEPS:
        df = df.selectExpr(
            "*", *(template.replace("$text", input_col) for template in step)
        )
    return df.withColumn(output_col, F.expr(_PARSED_NUMBER_EXPR)).drop(*_HELPER_COLUMNS)


def exact_sum(value: Column | str) -> Column:
    """Sum integers exactly, regardless of row order; null on empty input or 64-bit overflow.

    Returning null on overflow prevents one run with extreme counts from failing a multi-run job.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast("decimal(28,0)")).try_cast("long")


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0))


def array_sum(values: Column | str) -> Column:
    """Sum an array of non-null values, accumulating as a double to avoid integer overflow."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sorted_median(array_col: str) -> Column:
    """Return the median of a sorted array of non-null values, or null if the array is empty."""
    lower, upper = (
        f"get({array_col}, int((size({array_col}) - {offset}) div 2))"
        for offset in (1, 0)
    )
    return F.expr(f"(double({lower}) + {upper}) / 2")
