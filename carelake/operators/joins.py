"""Joins that stay balanced when one key holds a large share of the rows.

A key that holds a third of a table would otherwise send a third of the table to one task of a
sort-merge join. ``salted_join`` finds such keys from a sample, spreads each one's rows over
several salt values by a deterministic hash, and repeats only those keys' rows of the other side
once per salt value. It is a single join: each side is read and shuffled once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.001, fraction: float = 0.01, seed: int = 17) -> dict[str, float]:
    """Keys holding at least ``share`` of a ``fraction`` sample of ``df``, with their sampled share.

    At most ``1 / share`` keys can qualify, whatever the size of the data. The sample only finds
    keys; no row is dropped from any join.
    """
    sample = df.select(F.col(key).alias("key")).sample(fraction=fraction, seed=seed)
    # The row of all keys together is the largest, so it is among the first.
    counts = sample.rollup("key").agg(F.count(F.lit(1)).alias("n"), F.grouping("key").alias("all"))
    largest = counts.orderBy(F.desc("all"), F.desc("n")).limit(math.ceil(1 / share) + 2).collect()
    total = sum(r["n"] for r in largest if r["all"])
    return {r["key"]: r["n"] / total for r in largest if not r["all"] and r["key"] is not None and r["n"] >= share * total}


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    share: float = 0.001,
    fraction: float = 0.01,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` split over salt values.

    ``how`` is ``inner`` or ``left`` (``big`` on the left). Rows of a hot key are spread over
    ceil(s / share) values (s: the key's sampled share) by a hash of the columns ``salt_by``, by
    default all of them; other rows have the salt 0. Works with adaptive execution on or off.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    splits = [(k, splits_for(s, share)) for k, s in hot_keys(big, key, share, fraction).items()]
    if not splits:
        return big.join(small, key, how)
    kind = big.schema[key].dataType.simpleString()
    hot = F.broadcast(big.sparkSession.createDataFrame(splits, f"_hot {kind}, _splits long"))
    salt = F.pmod(F.xxhash64(*(salt_by or big.columns)), F.coalesce("_splits", F.lit(1)))
    salted = big.join(hot, F.col(key) == F.col("_hot"), "left").withColumn("_salt", salt).drop("_hot", "_splits")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_splits", F.lit(1)) - 1))
    repeated = small.join(hot, F.col(key) == F.col("_hot"), "left").withColumn("_salt", copies).drop("_hot", "_splits")
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


def splits_for(share_of_rows: float, share: float = 0.001) -> int:
    """How many salt values a key holding ``share_of_rows`` is split into."""
    return max(1, math.ceil(share_of_rows / share))
