"""rebuy: repeat-purchase analytics on Spark.

The library turns retail invoice lines into per-customer features and
repurchase labels, orders customers in time for chronological folds,
rebalances classes, fits and tunes boosted trees, and scores, evaluates and
explains them.  Every public function takes and returns Spark DataFrames (or
fitted models) so the work is planned by Catalyst and runs on the cluster.

Subpackages:

* ``sources``   - declared-schema readers and writers (Parquet, CSV, workbooks).
* ``functions`` - column expressions shared by the jobs (day arithmetic,
  customer number text, F1).
* ``operators`` - table operators: cleaning, customer aggregates, ordering and
  sampling, folds, encoding, neighbours and oversampling, metrics, explanation.
* ``plans``     - end-to-end jobs: ingest, train and evaluate, score, explain.
* ``streaming`` - Structured Streaming versions of cleaning, summaries, labels
  and scoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
