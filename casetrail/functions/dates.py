"""Date and time expressions.

All parsing uses the ``try_`` family so that an unparseable value becomes NULL
under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts per source field, tried in order.
CRIME_TIME_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss"
VERDICT_DATE_LAYOUTS = ("MM/dd/yyyy", "dd-MMM-yyyy")
VICTIM_BIRTH_LAYOUTS = ("yyyy-MM-dd",)
DEFENDANT_BIRTH_LAYOUTS = ("dd/MM/yyyy",)
CORRECTIONS_DATE_LAYOUTS = ("dd.MM.yyyy", "yyyy-MM-dd")


def parse_date(c: Column, layouts) -> Column:
    """The first layout that parses the whole text; month names in any case.

    A failed parse raises and catches an error, which costs far more than a look at one character.
    So a layout that begins with a two-digit field is tried only where its separator follows."""
    def attempt(layout: str) -> Column:
        parsed = F.try_to_date(c, layout)
        return parsed if layout[2].isalpha() else F.when(F.substring(c, 3, 1) == layout[2], parsed)

    return F.coalesce(*[attempt(layout) for layout in layouts])


def parse_timestamp(c: Column, layout: str | None = None) -> Column:
    """A timestamp in the given layout, or ISO-8601 (offsets honoured) when None.

    ISO texts need a full date and time: a time alone would be read as today's."""
    if layout is None:
        return F.when(c.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), c.try_cast("timestamp"))
    return F.try_to_timestamp(c, F.lit(layout))


def exact_age(on: Column, born: Column) -> Column:
    """Whole years between two dates: the year difference, less one when the
    month and day of ``on`` come before the birthday (so 29 February birthdays
    turn over on 1 March in common years).

    Read as numbers such as 20210318, the dates differ by 10,000 per year.  Each date is named once:
    where a filter takes this expression over, it parses a date as often as the date is named."""
    def number(date: Column) -> Column:
        return F.translate(date.cast("string"), "-", "").cast("long")

    return F.floor((number(on) - number(born)) / 10_000).cast("int")


def duration_months(n: Column, unit: Column) -> Column:
    """Sentence length in months: years give 12n, months give n, any case; else NULL."""
    u = F.lower(unit)
    return (
        F.when(u.isin("year", "years"), n * 12)
        .when(u.isin("month", "months"), n)
        .cast("int")
    )


def release_status(release: Column) -> Column:
    return F.when(release.isNull(), F.lit("Still Imprisoned")).otherwise(F.lit("Released"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of year, month and day; NULL when no such date exists."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")


def utc_batch_start(ts: Column, hours: int = 8) -> Column:
    """Start of the UTC slot of ``hours`` hours (aligned to midnight) holding ``ts``;
    NULL when ``ts`` is NULL, so rows without an instant stay together in one
    unknown batch instead of being dropped."""
    width = hours * 3600
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width)
