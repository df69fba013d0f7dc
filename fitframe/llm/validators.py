"""Checksum and range validators for PII, as Spark expressions over a matched string."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


def is_card_number(match: Column) -> Column:
    """True for 13 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return length(digits).between(13, 19) & (
        _digit_sum(reverse(digits), luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """True for 15 to 34 characters that pass the IBAN mod-97 check.

    The remainder must be 1 after moving the first four characters to the end and mapping A-Z to 10-35.
    """

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    compact = replace(match, lit(" "))
    rotated = split(concat(substr(compact, lit(5)), left(compact, lit(4))), "")
    values = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return length(compact).between(15, 34) & (
        aggregate(values, lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """True if the digits pass the ABA routing number checksum: weighted 3, 7, 1, they sum to a multiple of 10."""
    return (
        _digit_sum(match, lambda digit, index: digit * lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def is_social_security_number(match: Column) -> Column:
    """True unless the area, group or serial of ``AAA-GG-SSSS`` is one that is never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def is_ip_address(match: Column) -> Column:
    """True if every dot-separated octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """True for 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""),
        lambda digit, index: term_fn(F.ascii(digit) - ord("0"), index),
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)
