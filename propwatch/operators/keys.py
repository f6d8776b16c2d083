"""Keep-one-row-per-key helpers shared by the operators.

``latest_per_key`` filters ``row_number() == 1``; Spark plans that as a partial
``WindowGroupLimit`` before the shuffle, so every map task forwards at most one
row per key and a hot key does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order`` (pass ``.desc()`` columns for latest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
