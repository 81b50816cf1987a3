"""Parsing of the shelf log's text time stamps.

The dumps write times as ``Tue Oct 17 09:40:11 -0700 2017``.  The wall-clock
part is kept and the weekday and offset are ignored, so a parsed value never
depends on a time zone.  Parsing is a single regular-expression search per
value, whose parts are put in ISO order and cast; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order; matched case-insensitively.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Years a parsed time may carry (the range of nanosecond time stamps).
MIN_YEAR = 1678
MAX_YEAR = 2261

_WORD = r"[\p{L}\p{N}_]"
_SIGNS = {"negative": "-", "any": "[-+]", "utc": "[-+]"}


def event_time_pattern(offsets: str = "negative") -> str:
    """The search pattern: weekday, month, day, time, offset, year.

    Every part has a fixed width, so the parts are read back from the
    match by position.
    """
    if offsets not in _SIGNS:
        raise ValueError(f"offsets must be one of {sorted(_SIGNS)}")
    sign = _SIGNS[offsets]
    return (f"{_WORD}{{3}} {_WORD}{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            f" {sign}[0-9]{{4}} [0-9]{{4}}")


def parse_event_time(col: Column | str, offsets: str = "negative") -> Column:
    """Text time to ``TIMESTAMP_NTZ``; null when absent, malformed or impossible.

    ``offsets="negative"`` accepts only ``-hhmm`` offsets, ``"any"`` also
    ``+hhmm``; both ignore the offset value.  ``"utc"`` accepts either sign
    and shifts the wall-clock time to UTC by the offset.
    """
    c = F.col(col) if isinstance(col, str) else col
    # The match is bound once as a lambda variable, so the regular expression
    # runs once per value even where Catalyst copies the expression into a
    # pushed-down filter (filters get no common-subexpression elimination).
    match = F.array(F.regexp_extract(c, event_time_pattern(offsets), 0))
    return F.element_at(F.transform(match, lambda m: _stamp_of_match(m, offsets)), 1)


def _stamp_of_match(m: Column, offsets: str) -> Column:
    """The time stamp spelled by a fixed-width match; null when impossible."""
    months = F.create_map(*[F.lit(x) for k, name in enumerate(MONTH_ABBREVIATIONS, 1) for x in (name, f"-{k:02}-")])
    year = F.substring(m, 27, 4)
    # One cast of the whole text is faster than a number for each part.
    stamp = F.concat(year, months[F.lower(F.substring(m, 5, 3))], F.substring(m, 9, 11)).try_cast("timestamp_ntz")
    value = F.when(year.between(str(MIN_YEAR), str(MAX_YEAR)), stamp)
    if offsets == "utc":
        sign = F.when(F.substring(m, 21, 1) == "-", F.lit(1)).otherwise(F.lit(-1))
        minutes = (F.substring(m, 22, 2).try_cast("int") * 60
                   + F.substring(m, 24, 2).try_cast("int")) * sign
        value = F.timestamp_add("MINUTE", minutes, value)
    return value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (wall-clock, no zones)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)
