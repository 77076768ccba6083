"""Steps that compare whole invoice lines move them once, by invoice and time."""
from __future__ import annotations

import datetime as dt

import pytest

from rebuy.operators import cohorts
from rebuy.sources.tables import INVOICE_LINES_SCHEMA

T0 = dt.datetime(2011, 1, 1)


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line]


@pytest.mark.parametrize("compare", [cohorts.copies_counted_once])
def test_lines_are_dealt_out_once_by_invoice(spark, compare):
    moved, = _exchanges(compare(spark.createDataFrame([], INVOICE_LINES_SCHEMA)))
    assert "Invoice" in moved and "Description" not in moved
