"""Mixing of sources against their targets worked out step by step."""
from __future__ import annotations

import random

import pytest

from rebuy.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def _reshared(sizes: dict, weights: dict, budget: float, repeats: int) -> dict:
    """Targets by sharing the excess again and again."""
    targets, full, left = {}, set(), budget
    while True:
        open_ = [s for s in sizes if s not in full]
        total = sum(weights[s] for s in open_)
        targets |= {s: left * weights[s] / total for s in open_}
        over = [s for s in open_ if targets[s] > repeats * sizes[s]]
        if not over:
            return targets
        for s in over:
            targets[s] = repeats * sizes[s]
            full.add(s)
            left -= targets[s]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    names = ["hot"] * 60 + ["b", "a", "é", "Z", None, "d", "e"]
    rows = [(i, draw.choice(names), "\t word\n" * draw.randint(0, 30) + "x\x0by", "clashes") for i in range(600)]
    rows += [(1000, "hot", None, None), (1001, "quiet", None, None), (1002, "b", "", None), (None, "b", "a b", None), (2000, "b", "a b", None), (2000, "b", "a b", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_rows", [mixing.BLOCK_ROWS, 7])
def test_sources_come_near_their_targets(spark, docs, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == docs.count()
    words = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert all(r.size == words[r.doc_id] for r in rows)
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in {r.source for r in rows}}
    names = sorted(s for s in sizes if s is not None) + [None]
    budget = 1.5 * sum(sizes.values())
    wanted = _reshared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, budget, 2)
    for s in sizes:
        of = [r for r in rows if r.source == s]
        assert {r.source_size for r in of} == {sizes[s]}
        assert all(r.target == pytest.approx(wanted[s]) for r in of)
        taken, longest = sum(r.repeats * r.size for r in of), max(r.size for r in of)
        assert abs(taken - wanted[s]) <= 2 * longest
        # The virtual times are the source's words so far by its target.
        so_far = 0
        for r in sorted((r for r in of if r.size and r.target), key=lambda r: r.finish):
            so_far += r.size
            assert r.finish == pytest.approx(so_far / r.target)
    copies = sorted((r.finish + i * r.source_size / r.target, r.size, i < r.repeats) for r in rows if r.size and r.target for i in range(2))
    used = sum(size for _, size, taken in copies if taken)
    first_left = next(c for c in copies if not c[2])
    assert used <= budget < used + sum(c[1] for c in copies if c[0] == first_left[0])
    assert all(taken == (time < first_left[0]) for time, _, taken in copies)


def test_reruns_agree_whatever_the_partitions(docs):
    once, again = (sorted(map(str, mixing.mix_documents(d).collect())) for d in (docs, docs.repartition(5)))
    assert once == again


def test_mixed_order_and_given_weights(spark, docs):
    weights = spark.createDataFrame([("b", 1.0), ("d", 3.0), ("nowhere", 1.0)], "source string, weight double")
    mix = mixing.mix_documents(docs, weights, budget_share=0.01, max_repeats=1)
    order = mixing.in_mixed_order(mix).collect()
    assert {r.source for r in order} <= {"b", "d"} and order
    assert [r.finish for r in order] == sorted(r.finish for r in order)
    assert len(order) == sum(r.repeats for r in mix.collect())


def test_no_documents_and_no_words(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mixing.mix_documents(spark.createDataFrame([(1, "a", None, None), (2, None, " ", None)], SCHEMA)).collect()
    assert [(r.size, r.target, r.repeats) for r in rows] == [(0, 0.0, 0)] * 2
