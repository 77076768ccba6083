"""Table operators: cleaning, customer aggregates, ordering, folds, encoding, neighbours,
resampling, boosting, metrics and explanation."""
