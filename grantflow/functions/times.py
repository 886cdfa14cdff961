"""Time parsing expressions.

All results are instants; none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the timestamps Spark can hold: 0001-01-01 to 9999-12-31 (UTC).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_millis_text(c: Column) -> Column:
    """Epoch milliseconds held as text; null, empty, non-numeric or out-of-range give null."""
    millis = c.try_cast("bigint")
    in_range = millis.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999)
    return F.when(in_range, F.timestamp_millis(millis))


def epoch_seconds(c: Column) -> Column:
    """Epoch seconds (a number or numeric text) as a timestamp; out of range gives null."""
    seconds = c.try_cast("bigint")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def iso_instant_seconds(c: Column) -> Column:
    """ISO-8601 text with a zone offset, cut to whole seconds; unparsable gives null."""
    instant = c.try_cast("timestamp")
    return F.timestamp_seconds(F.unix_seconds(instant))


def utc_datetime_text(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text read as UTC; empty or unparsable gives null."""
    text = F.nullif(F.trim(c), F.lit(""))
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def day_month_year_text(c: Column) -> Column:
    """``DD-Mon-YYYY`` text with English month names as a date; empty or unparsable gives null."""
    text = F.nullif(F.trim(c), F.lit(""))
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("d-MMM-yyyy Z"))
    return utc_day(parsed)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
