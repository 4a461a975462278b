"""Strict parsers for untrusted text. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from stationflow.functions.numbers import finite_or_null

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A({_DATE}[T ]{_MINUTE})(?:(:[0-5]\d)(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?\z"
_QUOTED = r'"((?:[^"]++|"")*+)"?'


def has_text(text: Column) -> Column:
    """Check whether the text contains any character other than Unicode whitespace."""
    return text.rlike(r"\P{IsWhite_Space}")


def parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER), text).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``1.5f`` or ``0x1p3``."""
    return finite_or_null(when(text.rlike(_DECIMAL), text).try_cast("double"))


def parse_minute(text: Column) -> Column:
    """Parse a local timestamp in the exact format ``YYYY-MM-DDTHH:MM``."""
    return when(text.rlike(rf"\A{_DATE}T{_MINUTE}\z"), text).try_cast("timestamp_ntz")


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time, ignoring fractional seconds and the UTC offset."""
    normalized = when(text.rlike(_ISO_TIME), regexp_replace(text, _ISO_TIME, "$1$2"))
    return normalized.try_cast("timestamp_ntz")


def parse_csv_record(record: Column) -> Column:
    """Split a CSV record into any number of fields. Empty fields, quoted or not, become null."""

    def unquote(field: Column) -> Column:
        inner = replace(
            regexp_replace(field, rf"\A{_QUOTED}", "$1"), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'), when(field.startswith('"'), inner).otherwise(field)
        )

    pattern = lit(rf"((?:{_QUOTED})?[^,]*+),")
    return transform(regexp_extract_all(concat(record, lit(",")), pattern, 1), unquote)
