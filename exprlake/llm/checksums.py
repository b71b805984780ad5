"""Column expressions that validate candidate identifiers found by regex matching."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _digit_sum(digits: Column, weight_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda d, index: weight_fn(d.try_cast("int"), index)
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def has_digit_count(text: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the number of digits is within the given bounds, inclusive."""
    return F.length(_extract_digits(text)).between(min_digits, max_digits)


def passes_luhn(text: Column) -> Column:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812).

    Every second digit from the right is doubled.
    """

    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    return _digit_sum(F.reverse(_extract_digits(text)), apply_weight) % 10 == 0


def passes_mod_97(text: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN (ISO 7064), mapping letters to 10 through 35."""
    compact = F.replace(text, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(F.split(rotated, ""), lambda c: F.conv(c, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def passes_routing_check(text: Column) -> Column:
    """Validate the checksum of a US ABA routing number, using repeating weights 3, 7 and 1."""
    return (
        _digit_sum(text, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def has_byte_parts(text: Column) -> Column:
    """Check that every dot-separated octet is at most 255."""
    return F.forall(F.split(text, r"\."), lambda octet: octet.try_cast("double") <= 255)
