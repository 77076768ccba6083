"""Attaching per-key values to row-level data when a few keys are very heavy.

Joining lines to a per-customer table shuffles both sides by customer.  If one
customer owns a large share of the lines, its partition lands in one task.
``attach_per_key`` salts only the heavy keys: their rows are spread over
``salt_buckets`` sub-keys and the matching per-key row is copied once per
sub-key.  The list of heavy keys is broadcast; it is bounded because at most
``total_rows / hot_rows`` keys can each exceed ``hot_rows`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more rows than this is spread over several tasks.
DEFAULT_HOT_ROWS = 2_000_000
#: How many sub-keys a heavy key is spread over.
DEFAULT_SALT_BUCKETS = 64

_SALT = "_salt"
_HOT = "_hot"


def attach_per_key(rows: DataFrame, per_key: DataFrame, key: str, weight: str,
                   salt_by: Column | str, hot_rows: int = DEFAULT_HOT_ROWS,
                   salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Inner-join ``rows`` to ``per_key`` on ``key``.

    ``per_key`` has one row per key and a column ``weight`` holding the number
    of ``rows`` rows of that key.  ``salt_by`` is a row-level column (such as
    a line id) that spreads a heavy key's rows evenly.
    """
    salt_col = F.col(salt_by) if isinstance(salt_by, str) else salt_by
    heavy = (per_key.where(F.col(weight) > hot_rows)
             .select(key, F.lit(True).alias(_HOT)))
    salted_rows = (rows.join(F.broadcast(heavy), on=key, how="left")
                   .withColumn(_SALT, F.when(F.col(_HOT), F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
                               .otherwise(F.lit(0)).cast("int"))
                   .drop(_HOT))
    salted_keys = per_key.withColumn(_SALT, F.explode(
        F.when(F.col(weight) > hot_rows, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        .otherwise(F.array(F.lit(0)))))
    return salted_rows.join(salted_keys.drop(weight), on=[key, _SALT], how="inner").drop(_SALT)
