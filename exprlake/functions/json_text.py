"""Strict JSON parsing and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Keep null fields and write timestamps in UTC with microsecond precision.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def is_json_object(body: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null.

    ``from_json`` ignores trailing content after the first value, so the text is wrapped in an
    array and followed by a sentinel object. The sentinel parses as the second element only if
    there is no trailing content. It holds the SHA-256 of the text, so the input cannot forge it.
    """
    digest = F.sha2(body, 256)
    wrapped_json = F.concat(F.lit("["), body, F.lit(',{"_end":"'), digest, F.lit('"}]'))

    def is_object_with_sentinel(parsed: Column) -> Column:
        return (
            (F.size(parsed) == 2)
            & F.get(parsed, 0).isNotNull()
            & (F.get(parsed, 1)["_end"] == digest)
        )

    parsed = F.from_json(
        wrapped_json, "array<struct<_end string>>", _STRICT_JSON_OPTIONS
    )
    # Bind the parsed value to a lambda variable so that the text is parsed only once.
    return F.coalesce(F.exists(F.array(parsed), is_object_with_sentinel), F.lit(False))


def parse_json_object(body: Column | str, schema: str) -> Column:
    """Parse a JSON object using ``schema``. Missing fields and incompatible values become null."""
    return F.from_json(body, schema, _STRICT_JSON_OPTIONS)
