"""Parsing of publication times and salary amounts from dirty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillgrid.functions.text import once

# ISO-8601 date (extended YYYY-MM-DD or basic YYYYMMDD), optionally followed by
# 'T' or a space and a time (HH, HH:MM, HH:MM:SS or their basic forms, with an
# optional '.' or ',' fraction), optionally followed by a UTC offset.
_ISO = (
    r"^(\d{4}-\d{2}-\d{2}|\d{8})"
    r"(?:[T ](\d{2}(?::\d{2}(?::\d{2})?|\d{2}(?:\d{2})?)?)(?:[.,](\d+))?"
    r"([+-]\d{2}(?::?\d{2}(?::?\d{2}(?:\.\d+)?)?)?)?)?$"
)
_AMOUNT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
_MAX_AMOUNT = 10**10


def parse_timestamp(cleaned: Column) -> Column:
    """Instant from cleaned ISO-8601 text; text without an offset is UTC; anything else is null.

    Every 'Z' is read as '+00:00' first.  A fraction needs seconds and is
    truncated to microseconds; impossible dates and times give null.
    """
    text = F.replace(cleaned, F.lit("Z"), F.lit("+00:00"))
    parts = F.struct(
        F.replace(F.regexp_extract(text, _ISO, 1), F.lit("-"), F.lit("")).alias("date"),
        F.replace(F.regexp_extract(text, _ISO, 2), F.lit(":"), F.lit("")).alias("clock"),
        F.regexp_extract(text, _ISO, 3).alias("fraction"),
        F.regexp_replace(F.regexp_extract(text, _ISO, 4), r"[:.]", "").alias("offset"),
    )
    return F.when(text.rlike(_ISO), once(parts, _instant))


def _instant(parts: Column) -> Column:
    date, clock, fraction, offset = (parts[name] for name in ("date", "clock", "fraction", "offset"))

    def part(s: Column, start: int, length: int, default: str = "0") -> Column:
        piece = F.substring(s, start, length)
        return F.when(piece == "", F.lit(default)).otherwise(piece).try_cast("int")

    hour, minute, second = part(clock, 1, 2), part(clock, 3, 2), part(clock, 5, 2)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("decimal(12,0)")
    has_fraction = fraction != ""
    fraction_ok = ~has_fraction | (F.length(clock) == 6)
    seconds = (second.cast("decimal(12,6)") + micros / F.lit(1_000_000)).try_cast("decimal(10,6)")
    local = F.try_make_timestamp(
        F.substring(date, 1, 4).try_cast("int"),
        F.substring(date, 5, 2).try_cast("int"),
        F.substring(date, 7, 2).try_cast("int"),
        hour,
        minute,
        seconds,
        F.lit("UTC"),
    )
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h, off_m, off_s = part(offset, 2, 2), part(offset, 4, 2), part(offset, 6, 2)
    off_seconds = sign * (off_h * 3600 + off_m * 60 + off_s)
    valid = (
        fraction_ok
        & (hour < 24)
        & (minute < 60)
        & (second < 60)
        & (off_m < 60)
        & (off_s < 60)
        & (F.abs(off_seconds) < 86400)
    )
    instant = F.timestamp_micros(F.unix_micros(local) - off_seconds.cast("bigint") * F.lit(1_000_000))
    return F.when(valid, instant)


def parse_amount(cleaned: Column) -> Column:
    """decimal(12,2) from cleaned text: spaces removed, ',' read as '.', '_' between digits dropped.

    Rounded half away from zero to cents; unreadable, non-finite or
    magnitude of 10^10 or more gives null.  Negative values are kept.
    """
    text = F.replace(F.replace(cleaned, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))
    text = F.regexp_replace(text, r"(?<=\d)_(?=\d)", "")
    number = F.round(F.when(text.rlike(_AMOUNT), text.try_cast("decimal(38,18)")), 2)
    return once(number, lambda n: F.when(F.abs(n) < F.lit(_MAX_AMOUNT), n.try_cast("decimal(12,2)")))
