"""Outputs are written as versions: reruns replace what readers see and
never delete earlier files."""
from __future__ import annotations

from rebuy.plans import line_jobs
from rebuy.sources import versions


def test_ingest_writes_new_versions(spark, sf0001, tmp_path):
    target = str(tmp_path / "clean")
    a = line_jobs.ingest_transactions(spark, sf0001, output=target).count()
    b = line_jobs.ingest_transactions(spark, sf0001, output=target).count()
    assert a == b and len(versions.complete_versions(spark, target)) == 2
    assert versions.read_latest_parquet(spark, target).count() == a


def test_scoring_batch_has_no_label_or_dates(spark, sf0001, tmp_path):
    rows = line_jobs.scoring_batch(spark, sf0001, output=str(tmp_path / "batch"))
    assert rows.count() == 15
    assert not {"did_repurchase_7d", "first_date", "last_date", "days_to_repurchase"} & set(rows.columns)
