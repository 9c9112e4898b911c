"""Date text to ``timestamp_ntz`` with a fixed, ordered list of formats."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Parts = tuple[Column, Column, Column, Column, Column, Column]


@dataclass(frozen=True)
class DateFormat:
    """A date layout: a regular expression that accepts it, and a function
    returning (year, month, day, hour, minute, second) from accepted text.

    The check is one anchored match; the parts are then cut out with ``split``
    or fixed positions, which is much cheaper than a capture per part.
    """

    name: str
    pattern: str
    parts: Callable[[Column], Parts]


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _slash_parts(month_first: bool) -> Callable[[Column], Parts]:
    def parts(text: Column) -> Parts:
        pieces = F.split(text, "/")
        first, second, year = _int(pieces[0]), _int(pieces[1]), _int(pieces[2])
        month, day = (first, second) if month_first else (second, first)
        zero = F.lit(0)
        return year, month, day, zero, zero, zero
    return parts


def _iso_parts(text: Column) -> Parts:
    def at(pos: int, length: int) -> Column:
        return _int(F.substring(text, pos, length))
    has_time = F.length(text) > 10
    zero = F.lit(0)
    return (at(1, 4), at(6, 2), at(9, 2),
            F.when(has_time, at(12, 2)).otherwise(zero),
            F.when(has_time, at(15, 2)).otherwise(zero),
            F.when(has_time, at(18, 2)).otherwise(zero))


MONTH_DAY_YEAR = DateFormat("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}\z", _slash_parts(month_first=True))
ISO_DATE_TIME = DateFormat("yyyy-MM-dd[ HH:mm:ss]", r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z", _iso_parts)
DAY_MONTH_YEAR = DateFormat("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}\z", _slash_parts(month_first=False))

# Tried in this order; the first layout that yields a valid calendar date wins,
# so '5/7/2022' is 7 May and '17/5/2022' is 17 May.
DEFAULT_DATE_FORMATS: tuple[DateFormat, ...] = (MONTH_DAY_YEAR, ISO_DATE_TIME, DAY_MONTH_YEAR)


def _attempt(text: Column, fmt: DateFormat) -> Column:
    year, month, day, hour, minute, second = fmt.parts(text)
    # make_timestamp rolls a 60th second into the next minute; reject it.
    built = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(text.rlike(fmt.pattern) & (second < 60), built)


def parse_date_text(col: Column | str, formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse date text into ``timestamp_ntz``; impossible or unknown text is NULL.

    The result does not depend on the session time zone: it is midnight, or
    the time written in the text. Two-digit years, words and impossible dates
    such as '31/04/2024' give NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    text = text.cast("string")
    return F.coalesce(*[_attempt(text, f) for f in formats]).cast("timestamp_ntz")
