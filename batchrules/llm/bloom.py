"""A blocked Bloom filter in DataFrame operations, to keep most rows out of a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest filter: 2^18 blocks of 64 bits are 2 MB, broadcast however many
# keys there are.  Four bits a key keep false positives near 1% up to some
# 2 million keys; beyond that more rows pass.
FILTER_BLOCKS = 1 << 18
BITS_PER_KEY = 4


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key inside its block: six bits of a second hash choose each."""
    h = F.xxhash64(F.lit("bits"), key)
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
           for i in range(BITS_PER_KEY)]
    mask = bit[0]
    for b in bit[1:]:
        mask = mask.bitwiseOR(b)
    return mask


def possible_matches(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among ``keys``' column of that name: all that are, and few others.

    An exact join has to follow.  NULL matches nothing.
    """
    key = F.col(column)
    blocks = keys.where(key.isNotNull()).select(_block(key).alias("__block"), _mask(key).alias("__mask")) \
        .groupBy("__block").agg(F.bit_or("__mask").alias("__bits"))
    return rows.where(key.isNotNull()).withColumn("__block", _block(key)).join(F.broadcast(blocks), "__block") \
        .where(F.col("__bits").bitwiseAND(_mask(key)) == _mask(key)).drop("__block", "__bits")
