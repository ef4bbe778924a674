"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# White space removed from both ends of a ticket file: the Unicode White_Space
# property (space, tab, CR, LF, NEL, no-break and the other Unicode spaces).
_EDGE_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Standard base64: A-Z, a-z, 0-9, '+', '/', '=' padding, length a multiple
# of four, no white space or line breaks.
_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# A 32-bit integer as text: optional ASCII white space around one optional sign
# and one or more ASCII digits.
_INTEGER_TEXT = r"\A[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*\z"

# Only ASCII digits, at least one.
_ALL_DIGITS = r"\A[0-9]+\z"

# A date as MM/dd/yyyy with two-digit month and day and four-digit year.
_US_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Round half away from zero to two places, as ``decimal(20,2)``."""
    return F.round(col_or_name(c), 2).cast("decimal(20,2)")


def whole_number(c: Column | str) -> Column:
    """Round half away from zero to an integer (2.5 -> 3, -2.5 -> -3)."""
    return F.round(col_or_name(c), 0).cast("int")


def grouped_whole_number(c: Column | str) -> Column:
    """Whole number with ',' thousands separators: 1234.5 -> '1,235'.

    ``format_number`` alone rounds half to even, so round first.
    """
    return F.format_number(F.round(col_or_name(c), 0), 0)


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(col_or_name(c), F.lit(""))


def all_digits(c: Column | str) -> Column:
    return col_or_name(c).rlike(_ALL_DIGITS)


def strip_edge_white_space(c: Column | str) -> Column:
    return F.regexp_replace(col_or_name(c), _EDGE_WHITE_SPACE, "")


def is_standard_base64(c: Column | str) -> Column:
    return col_or_name(c).rlike(_BASE64)


def base64_unbroken(c: Column | str) -> Column:
    """Base64 of binary without the line breaks Spark inserts every 76 chars."""
    return F.regexp_replace(F.base64(col_or_name(c)), r"[\r\n]", "")


def parse_int32(c: Column | str) -> Column:
    """Integer text with surrounding white space and one sign, else null."""
    text = col_or_name(c)
    return F.when(
        text.rlike(_INTEGER_TEXT),
        F.regexp_replace(text, r"[\t\n\x0B\f\r ]", "").try_cast("int"),
    )


def parse_us_date(c: Column | str) -> Column:
    """Strict MM/dd/yyyy; anything else (such as 1/2/2025) is null."""
    text = col_or_name(c)
    return F.when(text.rlike(_US_DATE), F.try_to_date(text, "MM/dd/yyyy"))


def csv_field(c: Column | str) -> Column:
    """One CSV field: quoted when it holds ',' or '"', quotes doubled."""
    text = col_or_name(c)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.contains(",") | text.contains('"'), quoted).otherwise(
        empty_if_null(text)
    )


def sole_json(text: Column | str) -> Column:
    """The JSON value that ``text`` consists of, as a variant; null for any other text.

    The parser ignores what follows a complete value. Inside an array and inside
    an object no such text can pass in both, so one value alone is left.
    """
    text = col_or_name(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def timestamp_utc(value: datetime) -> Column:
    """A ``timestamp`` literal for an instant, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_or_name(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def json_document(struct: Column, date_time: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> Column:
    """JSON text of a struct with nulls written and local date-times as ``date_time``.

    Local date-times must reach the struct as they are: formatting them first
    would take them through the session's time zone.
    """
    return F.to_json(
        struct,
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": date_time,
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "dateFormat": "yyyy-MM-dd",
        },
    )
