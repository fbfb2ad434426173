"""Column expressions that validate account and identity numbers to reject false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Repeating digit weights for the US (ABA) routing number checksum.
ROUTING_WEIGHTS = (3, 7, 1)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check whether the digit count is between ``min_digits`` and ``max_digits``, inclusive."""
    return F.length(extract_digits(value)).between(min_digits, max_digits)


def _to_base36_values(characters: Column) -> Column:
    """Map each character to its base-36 value: 0 to 9 for digits, 10 to 35 for letters."""
    return F.transform(F.split(characters, ""), lambda c: F.conv(c, 36, 10).cast("int"))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, number: acc + number)


def passes_luhn(value: Column) -> Column:
    """Validate a payment card's Luhn checksum, which doubles every second digit from the right."""
    weighted = F.transform(
        _to_base36_values(F.reverse(extract_digits(value))),
        lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
            digit * 2 % 9
        ),
    )
    return _array_sum(weighted) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end and expect 1 mod 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(
        _to_base36_values(rotated),
        F.lit(0),
        lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number) % 97,
    )
    return remainder == 1


def passes_mod_23(value: Column) -> Column:
    """Validate a Spanish DNI checksum: the final letter encodes the number modulo 23."""
    remainder = extract_digits(value).cast("int") % 23
    return F.substring(F.lit(DNI_LETTERS), remainder + 1, 1) == F.right(value, F.lit(1))


def passes_routing_check(value: Column) -> Column:
    """Validate a routing number checksum: the weighted digits must sum to a multiple of 10."""
    weights = F.array(*map(F.lit, ROUTING_WEIGHTS))
    weighted = F.transform(
        _to_base36_values(value), lambda digit, i: digit * weights[i % 3]
    )
    return _array_sum(weighted) % 10 == 0


def is_ipv4_address(value: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_issued_ssn(value: Column) -> Column:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")
