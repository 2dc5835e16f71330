"""Date and time expressions: click times, birth dates and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwell.schema import CLICK_TIME_FORMAT

# English month names and their numbers; a birth date may use the full name or
# its three-letter abbreviation, in any case.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

BIRTH_DATE_PATTERN = r"^(\d{1,2})-([A-Za-z]+)-(\d{4}|\d{2})$"

# A two-digit year lands in 20yy unless that is more than this many months
# after the as-of date; then it is taken 100 years earlier.
TWO_DIGIT_YEAR_WINDOW_MONTHS = 240


def resolve_as_of(as_of: dt.date | str | None = None) -> dt.date:
    """Fix the as-of date once per job: the given date, or today's date in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def _month_number(name: Column) -> Column:
    lowered = F.lower(name)
    expr = None
    for number, month in enumerate(MONTHS, start=1):
        cond = (lowered == F.lit(month)) | (lowered == F.lit(month[:3]))
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def parse_birth_date(col: Column | str, as_of: dt.date) -> Column:
    """Read a ``d-MMM-yy`` style birth date; NULL when the text is not a real date.

    Accepts a one- or two-digit day, an English month abbreviation or full name
    in any case, and a two- or four-digit year. Two-digit years read as 20yy,
    moved back a century when that is more than 240 months past ``as_of``.
    Impossible dates such as 31-Feb give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    day = F.regexp_extract(c, BIRTH_DATE_PATTERN, 1)
    month = _month_number(F.regexp_extract(c, BIRTH_DATE_PATTERN, 2))
    year_text = F.regexp_extract(c, BIRTH_DATE_PATTERN, 3)
    two_digit = F.length(year_text) == 2
    year = F.when(two_digit, F.concat(F.lit("20"), year_text)).otherwise(year_text)
    parsed = F.when(
        (day != "") & month.isNotNull(),
        F.try_to_date(F.concat_ws("-", year, month.cast("string"), day), "y-M-d"),
    )
    limit = F.add_months(F.lit(as_of), TWO_DIGIT_YEAR_WINDOW_MONTHS)
    return F.when(two_digit & (parsed > limit), F.add_months(parsed, -1200)).otherwise(parsed)


def age_in_years(birth_date: Column, as_of: dt.date) -> Column:
    """Whole 365-day years from ``birth_date`` to ``as_of``, truncated toward zero.

    Leap days are not corrected for, and a birth date after ``as_of`` gives a
    negative age; both follow the enrichment's long-standing definition.
    """
    return (F.datediff(F.lit(as_of), birth_date) / F.lit(365)).cast("int")


def click_timestamp(col: Column | str = "clickTime") -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` click time; NULL when it does not parse.

    The session time zone must be UTC (see ``clickwell.session.use_utc``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(CLICK_TIME_FORMAT))
