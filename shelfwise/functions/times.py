"""Timestamp parsing, Moscow business dates and act date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_space

BUSINESS_ZONE = "Europe/Moscow"
#: A text without a date, such as a bare time, is not a timestamp.
DATE_FIRST = r"^\s*[0-9]{4}-[0-9]{1,2}"
NO_DATE = "Нет даты"  # "No date": the marker used when an act carries no date cell


def iso_instant(text: Column) -> Column:
    """The instant an ISO 8601 text denotes (Z or offset honoured); NULL if unreadable."""
    return F.when(text.rlike(DATE_FIRST), F.try_to_timestamp(text))


def iso_wall(text: Column) -> Column:
    """The date and time as written, any Z or offset ignored; NULL if unreadable."""
    return F.when(iso_instant(text).isNotNull(), text.try_cast("timestamp_ntz"))


def zone_wall(instant: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock time of an instant in a named zone, as timestamp_ntz."""
    return F.convert_timezone(None, F.lit(zone), instant.cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one zone-less time to another; the session's time zone plays no part."""
    gap = end - start
    part = lambda unit: F.extract(F.lit(unit), gap)
    seconds = (part("DAY") * 24 + part("HOUR")) * 3600 + part("MINUTE") * 60 + part("SECOND")
    return seconds.cast("double") / 3600


def date_cell(d3: Column, f3: Column) -> Column:
    """D3 when non-empty, else F3, else the no-date marker (text kept exactly)."""
    return F.coalesce(F.nullif(d3, F.lit("")), F.nullif(f3, F.lit("")), F.lit(NO_DATE))


def fbs_act_date(text: Column) -> Column:
    """``d.m.yyyy`` after removing ' г.' and outer white space; invalid gives NULL."""
    s = strip_space(F.replace(text, F.lit(" г."), F.lit("")))
    return F.when(s.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"), F.try_to_date(s, "d.M.yyyy"))


def fbo_act_date(text: Column) -> Column:
    """First three digit runs as day, month and 4-digit year; invalid gives NULL."""
    runs = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)
    day, month, year = (F.get(runs, i) for i in range(3))
    iso = F.format_string("%04d-%02d-%02d", year.try_cast("int"),
                          month.try_cast("int"), day.try_cast("int"))
    ok = (F.size(runs) >= 3) & (F.length(year) == 4)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def spaced_act_date(text: Column) -> Column:
    """``d m yyyy`` after removing quotes and the letter г; a leftover dot gives NULL."""
    s = strip_space(F.translate(text, '"г', ""))
    parts = F.split(s, r"\s+")
    iso = F.format_string("%s-%s-%s", F.get(parts, 2), F.lpad(F.get(parts, 1), 2, "0"),
                          F.lpad(F.get(parts, 0), 2, "0"))
    return F.when(s.rlike(r"^\d{1,2}\s+\d{1,2}\s+\d{4}$"), F.try_to_date(iso, "yyyy-MM-dd"))
