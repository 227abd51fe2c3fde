"""Column expressions shared by the reports.

All are compositions of `pyspark.sql.functions`, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def is_live(status: ColumnOrName = "status") -> Column:
    """An order is live unless its status, in any case, is 'cancelled'.

    A NULL status is not live: the comparison is NULL and filters drop it.
    """
    return F.lower(_col(status)) != F.lit("cancelled")


def fold_text(c: ColumnOrName) -> Column:
    """Trim surrounding white space (tabs and newlines included) and lower-case."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole calendar days from the date of `start` to the date of `end`."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def micros_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole microseconds from `start` to `end` (timestamps without a zone), in any session time zone."""
    return _wall_micros(_col(end)) - _wall_micros(_col(start))


def seconds_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Exact seconds from `start` to `end` (timestamps without a zone), as a double, in any session time zone."""
    return micros_between(end, start).cast("double") / F.lit(1e6)


def _wall_micros(c: Column) -> Column:
    """Microseconds since 1970 as the clock on the wall counts them, without shifts for daylight saving."""
    minutes = (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def hours_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Fractional hours from `start` to `end`."""
    return seconds_between(end, start) / F.lit(3600.0)


def month_gap(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Calendar-month distance: January 31 to February 1 is 1."""
    a, b = _col(earlier), _col(later)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def age_in_years(dob: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Whole years from `dob` to `as_of`, the birthday counting on the day."""
    d, a = _col(dob), _col(as_of)
    before_birthday = (F.month(a) < F.month(d)) | (
        (F.month(a) == F.month(d)) & (F.dayofmonth(a) < F.dayofmonth(d))
    )
    return (F.year(a) - F.year(d) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def tier_label(value: ColumnOrName, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by inclusive lower bound.

    `labels[0]` covers everything below `bounds[0]` (NULL and negatives too);
    `labels[i + 1]` covers values at or above `bounds[i]`.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    v = _col(value)
    expr = F.lit(labels[0])
    for bound, label in zip(bounds, labels[1:]):
        expr = F.when(v >= F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


def default_tier_labels(bounds: Sequence[float]) -> list[str]:
    """'0-999', '1000-4999', ..., '20000+' style labels for integer bounds."""
    edges = [0, *[int(b) for b in bounds]]
    labels = [f"{lo}-{hi - 1}" for lo, hi in zip(edges, edges[1:])]
    return [*labels, f"{edges[-1]}+"]
