"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen.  Several obvious built-ins give different answers and are avoided on
purpose: ``datediff`` counts calendar days (23:00 to 01:00 is 1, elapsed days
want 0), ``timestampdiff`` truncates toward zero, ``dayofweek`` starts at
Sunday = 1, and casting the text ``'17850.0'`` straight to a long fails under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

#: The customer's "no repurchase" gap marker used by the feature table.
NO_GAP_DAYS = 999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_id_text(value: Column | str) -> Column:
    """Whole-number text of a customer number stored as a double or as text:
    ``17850.0`` and ``'17850.0'`` both give ``'17850'``; the fraction is cut
    toward zero and null stays null."""
    return _col(value).cast("double").cast("long").cast("string")


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later`` on naive times,
    rounded down (two hours before gives -1).  The interval is taken to
    seconds exactly, so daylight-saving changes never enter."""
    seconds = (_col(later) - _col(earlier)).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("long")


def calendar_days(later: Column | str, earlier: Column | str) -> Column:
    """Difference of the calendar dates of two naive times."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier))).cast("long")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts)).cast("int")


def line_revenue(quantity: Column | str = "Quantity", price: Column | str = "Price") -> Column:
    """Quantity times unit price, unrounded."""
    return _col(quantity).cast("double") * _col(price)


def exact_sum(value: Column | str) -> Column:
    """Sum money exactly (as a decimal) and return a double, so the result does
    not depend on the order rows arrive in."""
    return F.sum(_col(value).cast("decimal(38,10)")).cast("double")


def f1_score(precision: Column | str, recall: Column | str) -> Column:
    """Harmonic mean with a small guard: ``2pr / (p + r + 1e-9)``."""
    p, r = _col(precision), _col(recall)
    return F.lit(2.0) * p * r / (p + r + F.lit(1e-9))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, with 0/0 (and x/0) as 0."""
    num, den = _col(numerator).cast("double"), _col(denominator).cast("double")
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def to_indicator(value: Column | str) -> Column:
    """Boolean or whole number to a 0/1 long."""
    return _col(value).cast("long")
