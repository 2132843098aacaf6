"""Strict parsing of raw text into dates, timestamps and money.

Raw extracts are all text. Staging must fail the whole job on a value it
cannot type rather than turn it into NULL, and the validation report must
name exactly the values staging would reject, so both share the predicates
below. Values are stripped of surrounding Unicode spaces before checking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revspan.functions.text import strip_spaces

# Accepted text layouts.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Amounts are stored as decimal(10,2): at most 99,999,999.99 in size.
AMOUNT_TYPE = "decimal(10,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _typed_date(s: Column) -> Column:
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, DATE_FORMAT))


def _typed_timestamp(s: Column) -> Column:
    # The layout check pins the clock part; the day is checked as a date, so
    # the zoneless parse below never sees an invalid value.
    day_ok = F.try_to_date(F.substring(s, 1, 10), DATE_FORMAT).isNotNull()
    return F.when(
        s.rlike(TIMESTAMP_PATTERN) & day_ok,
        F.to_timestamp_ntz(s, F.lit(TIMESTAMP_FORMAT)),
    )


def _typed_amount(s: Column) -> Column:
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast(AMOUNT_TYPE))


def _strict(raw: Column, typed: Column, what: str) -> Column:
    """NULL stays NULL; a value that does not parse raises an error."""
    return F.when(raw.isNull(), F.lit(None)).otherwise(
        F.coalesce(typed, F.raise_error(F.concat(F.lit(f"invalid {what}: '"), raw, F.lit("'"))))
    )


def parse_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text naming a real day, as DATE; anything else fails the job."""
    raw = _col(c)
    return _strict(raw, _typed_date(strip_spaces(raw)), "date").cast("date")


def parse_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a zoneless timestamp; anything else fails."""
    raw = _col(c)
    return _strict(raw, _typed_timestamp(strip_spaces(raw)), "timestamp").cast("timestamp_ntz")


def parse_amount(c: Column | str) -> Column:
    """Plain decimal text rounded half away from zero to two places.

    Text that is not a number, or that rounds to 100,000,000 or more in size,
    fails the job.
    """
    raw = _col(c)
    return _strict(raw, _typed_amount(strip_spaces(raw)), "amount").cast(AMOUNT_TYPE)


def is_valid_date(c: Column | str) -> Column:
    raw = _col(c)
    return raw.isNull() | _typed_date(strip_spaces(raw)).isNotNull()


def is_valid_timestamp(c: Column | str) -> Column:
    raw = _col(c)
    return raw.isNull() | _typed_timestamp(strip_spaces(raw)).isNotNull()


def is_valid_amount(c: Column | str) -> Column:
    raw = _col(c)
    return raw.isNull() | _typed_amount(strip_spaces(raw)).isNotNull()
