"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchrules.session import new_work_path


def _stored(edges: DataFrame) -> DataFrame:
    """The links written to the shared folder: every round reads the one before it twice."""
    path = new_work_path(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` has two columns of one type; repeated links, both directions and
    links of a node with itself are fine.  Links with a NULL end are ignored.
    Nodes without links to others are left out.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour (large-star and small-star), which keeps the number
    of links and needs a logarithmic number of rounds.  Neighbour lists are
    never collected: a node with many links is a minimum and a join that
    adaptive execution can split.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = _stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where("b > a").join(smallest, "a") \
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
        edges = _stored(small)
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
