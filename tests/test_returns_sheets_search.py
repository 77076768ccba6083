"""Matching of returns against a stack of units, sheets added in any order, and the
guided search on a planted optimum."""
from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from rebuy.operators import returns
from rebuy.sources.tables import INVOICE_LINES_SCHEMA


def _lines(spark, rows):
    """Invented lines from (line_id, customer, product, quantity, hour)."""
    day = dt.datetime(2011, 1, 1)
    return spark.createDataFrame([(i, f"I{i}", product, None, q, day + dt.timedelta(hours=h), 2.0, c, None, "one") for i, c, product, q, h in rows],
                                 INVOICE_LINES_SCHEMA)


def test_worked_example(spark):
    rows = [(1, 1.0, "A", 5, 0), (2, 1.0, "A", 3, 1), (3, 1.0, "A", -4, 2)]
    found = {r.line_id: r for r in returns.net_purchases(returns.settle_returns(_lines(spark, rows))).collect()}
    assert (found[1].returned, found[2].returned, found[1].net_revenue) == (1, 3, 8.0)


def test_returns_take_the_latest_units(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([1.0, 2.0, None]), draw.choice("AB"), draw.randint(-6, 6), draw.randint(0, 25)) for i in range(300)]
    stacks: dict = {}
    expected, unmatched = {r[0]: 0 for r in rows if r[1] and r[3] > 0}, {}
    for i, customer, product, q, _ in sorted(rows, key=lambda r: (r[4], r[3] < 0, r[0])):
        stack = stacks.setdefault((customer, product), [])
        if customer and q > 0:
            stack.append([i, q])
        while customer and q < 0:
            if not stack:
                unmatched[i] = -q
                break
            units = min(-q, stack[-1][1])
            expected[stack[-1][0]] += units
            stack[-1][1] -= units
            q += units
            if not stack[-1][1]:
                stack.pop()
    settled = returns.settle_returns(_lines(spark, rows))
    assert {r.line_id: r.returned for r in returns.net_purchases(settled).collect()} == expected
    assert {r.line_id: r.unmatched for r in returns.unmatched_returns(settled).collect()} == unmatched


def test_work_for_a_group_grows_with_its_lines(spark):
    """A frame up to the group's end is added up again for each of its rows."""
    settled = returns.settle_returns(_lines(spark, [(1, 1.0, "A", 5, 0)]))
    assert "unboundedfollowing" not in settled._jdf.queryExecution().optimizedPlan().toString().lower()
