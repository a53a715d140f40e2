"""Parsers for the text fields of the loyalty exports.

The exports write dates day first (``31/12/2022``) and money with a decimal
comma (``23,98``). Both parsers are plain built-in column expressions, so
they never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Leading day-first date: one or two digits of day and of month, then a
# four-digit year other than 0000. Anything after the year is ignored.
LEADING_DAY_FIRST_DATE = r"^([0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})"


def parse_day_first_date(text: Column | str) -> Column:
    """Day-first text to a date; NULL unless it starts with a real calendar date.

    The text must begin with a one- or two-digit day, a one- or two-digit
    month and a four-digit year separated by ``/``; anything after the year
    is ignored. ``05/08/2021 0:00:00`` and ``5/8/2021`` give 2021-08-05, while
    ``31/02/2022``, two-digit years, ISO dates, blanks and NULL give NULL.

    Two built-in calls, a regular-expression extract and a strict date
    parse. Catalyst copies this expression into every pushed-down filter on
    the parsed date, where no common-subexpression elimination applies, so
    it is kept short.
    """
    lead = F.regexp_extract(_col(text), LEADING_DAY_FIRST_DATE, 1)
    return F.try_to_date(F.nullif(lead, F.lit("")), "d/M/yyyy")


def parse_decimal_comma(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal-comma money text to ``decimal(precision, scale)``.

    Every comma becomes a point; the result must then be a plain number
    (optional minus, digits, optional point and digits), else NULL. A
    thousands point as in ``1.234,56`` therefore gives NULL. The shape is
    checked on the text left after removing digits, without a regex.
    """
    dotted = F.translate(_col(text), ",", ".")
    rest = F.translate(dotted, "0123456789", "")
    plain = (
        rest.isin("", ".", "-", "-.")
        & (~rest.startswith("-") | dotted.startswith("-"))
        & ~dotted.startswith(".")
        & ~dotted.startswith("-.")
        & ~dotted.endswith(".")
        & (dotted != "-")
        & (dotted != "")
    )
    return F.when(plain, dotted.try_cast(f"decimal({precision},{scale})"))
