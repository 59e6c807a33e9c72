"""Formatting and validation of realtor names, passports and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surname, first name and patronymic.
NAME_PARTS = ("s_name", "f_name", "t_name")

# One capitalised Cyrillic word of two letters or more.
NAME_WORD_PATTERN = "[А-ЯЁ][а-яё]+"

# Passport format: a four-character series, a space and a six-character number.
PASSPORT_LENIENT_PATTERN = r"(?s)\A.{4} .{6}\z"
PASSPORT_DIGITS_PATTERN = r"\A[0-9]{4} [0-9]{6}\z"

# Capture groups of 1, 3, 3, 2 and 2 characters, the output template, and a regex for that output.
PHONE_GROUPS_PATTERN = r"(?s)\A(.?)(.{0,3})(.{0,3})(.{0,2})(.{0,2}).*"
PHONE_FORMAT = "+$1 ($2) $3 $4 $5 "
FORMATTED_PHONE_PATTERN = r"(?s)\A\+.? \(.{0,3}\) .{0,3} .{0,2} .{0,2} \z"


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def full_name() -> Column:
    """Join the three name parts with spaces, treating null parts as empty strings."""
    return F.concat_ws(" ", *[_null_to_empty(F.col(part)) for part in NAME_PARTS])


def name_with_initials() -> Column:
    """Return the surname followed by two initials, omitting null parts."""
    surname, *given_names = NAME_PARTS
    initials = [F.concat(F.substring(part, 1, 1), F.lit(".")) for part in given_names]
    return F.concat_ws(" ", surname, *initials)


def name_is_valid() -> Column:
    """Check that the non-null name parts form exactly three capitalised Cyrillic words."""
    return F.concat_ws(" ", *NAME_PARTS).rlike(
        rf"\A{NAME_WORD_PATTERN} {NAME_WORD_PATTERN} {NAME_WORD_PATTERN}\z"
    )


def passport_is_valid(passport: Column, digits_only: bool = False) -> Column:
    """Check that the passport is null or matches the expected format."""
    pattern = PASSPORT_DIGITS_PATTERN if digits_only else PASSPORT_LENIENT_PATTERN
    return passport.isNull() | passport.rlike(pattern)


def format_phone(phone: Column) -> Column:
    """Format the first eleven characters as a phone number, without validating them."""
    return F.regexp_replace(_null_to_empty(phone), PHONE_GROUPS_PATTERN, PHONE_FORMAT)


def format_phone_idempotent(phone: Column) -> Column:
    """Apply ``format_phone``, leaving already formatted numbers unchanged."""
    return F.when(phone.rlike(FORMATTED_PHONE_PATTERN), phone).otherwise(
        format_phone(phone)
    )
