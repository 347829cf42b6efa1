"""Set-based table operators the jobs are built from.

Each operator is written with the DataFrame API so Catalyst can push filters
into the scans, prune columns, and pick join strategies.  Where an operator is
a single Spark call it is used directly by the jobs and has no wrapper here.

Scale notes that apply throughout:

* aggregations are algebraic (sum, count, max, min, max of a struct), so Spark
  combines rows before the shuffle and a key holding a third of the rows still
  sends one partial row per partition;
* exact distinct counts are planned by Spark as a two-level aggregate, first on
  ``(key, value)`` and then on ``key``, which spreads a hot key;
* nothing is collected to the driver except one-row aggregates that are bounded
  by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchrules.functions.columns import ColumnOrName, col, step_months

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# Rows that one task sorts or aggregates at once.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int, spark: SparkSession) -> int:
    """Into how many parts to deal ``rows`` so that a task's memory does not grow with the table.

    Adaptive execution merges partitions by their compressed size, which can put
    millions of narrow rows into one task; a given number of parts is kept.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


# --- filters --------------------------------------------------------------------


def filter_keys(df: DataFrame, keys: DataFrame | Sequence, on: Keys) -> DataFrame:
    """Rows whose key is among ``keys`` (a DataFrame of keys or a list of values)."""
    on_ = _keys(on)
    if isinstance(keys, DataFrame):
        return df.join(keys.select(*on_).distinct(), on=on_, how="left_semi")
    if len(on_) != 1:
        raise ValueError("a list of values needs a single key column")
    return df.where(F.col(on_[0]).isin(list(keys)))


def lookup_failures(requests: DataFrame, rows: DataFrame, on: Keys,
                    count_col: str = "matches") -> DataFrame:
    """Requested keys that match no row or several, with their match count.

    A single-row lookup would fail for exactly these keys.  Matches are
    counted with an aggregate before the join, so a key with many rows sends
    one row per partition through the shuffle.
    """
    on_ = _keys(on)
    counts = rows.groupBy(*on_).agg(F.count(F.lit(1)).alias(count_col))
    return (
        requests.select(*on_).distinct()
        .join(counts, on=on_, how="left")
        .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))
        .where(F.col(count_col) != 1)
    )


# --- joins --------------------------------------------------------------------------


def hot_keys(df: DataFrame, c: str, hot_fraction: float = 0.01) -> list:
    """Keys holding at least ``hot_fraction`` of the rows, heaviest first.

    Keys and total are counted in one pass that combines rows before the
    shuffle; no more than ``1 / hot_fraction`` keys can be that heavy, which
    bounds the list.
    """
    counts = df.rollup(c).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("is_total"))
    # The heaviest rows are the total, perhaps NULL, and then the hot keys.
    top = counts.orderBy(F.desc("n"), F.desc("is_total")).limit(int(1 / hot_fraction) + 2).collect()
    return [r[0] for r in top[1:]
            if r[0] is not None and r["n"] >= hot_fraction * top[0]["n"]]


def skew_split_join(big: DataFrame, small: DataFrame, on: str, hot: Sequence,
                    how: str = "inner") -> DataFrame:
    """Join a large table to a table with unique keys, splitting off hot keys.

    Rows of the ``hot`` keys (see :func:`hot_keys`) join a broadcast of just
    the matching rows of ``small``, so they spread over all tasks instead of
    landing in the one task of their key; the other rows take a regular
    shuffled join.  Equals ``big.join(small, on, how)`` for ``inner`` and
    ``left`` joins when ``small`` has one row per key.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    if not hot:
        return big.join(small, on=on, how=how)
    is_hot = F.col(on).isin(list(hot))
    big_hot = big.where(is_hot)
    big_rest = big.where(F.col(on).isNull() | ~is_hot)
    small_hot = F.broadcast(small.where(is_hot))
    return big_hot.join(small_hot, on=on, how=how).unionByName(
        big_rest.join(small, on=on, how=how))


def filter_below_peak(df: DataFrame, c: str, peak: DataFrame) -> DataFrame:
    """Rows with ``c`` strictly below the one value of a one-row frame.

    The peak is evaluated once as a scalar subquery, never joined row by row.
    """
    return df.where(F.col(c) < peak.scalar())


# --- aggregates -----------------------------------------------------------------------


def count_matches_by(left: DataFrame, right: DataFrame, on: Keys, c: str,
                     name: str, cond: Column | None = None) -> DataFrame:
    """Per left row, the distinct count of ``right.c`` matching it; 0 when none.

    The right side is aggregated to one row per key before the join, so a key
    with many matches is combined map-side instead of being joined row by row.
    """
    on_ = _keys(on)
    r = right if cond is None else right.where(cond)
    counts = r.groupBy(*on_).agg(F.count_distinct(F.col(c)).alias(name))
    return (
        left.join(counts, on=on_, how="left")
        .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    )


def peak_group_count(counts: DataFrame, c: str, name: str = "peak") -> DataFrame:
    """Largest group count as a one-row frame; 0 when there are no groups."""
    return counts.agg(F.coalesce(F.max(F.col(c)), F.lit(0)).cast("long").alias(name))


def collect_ordered(df: DataFrame, keys: Keys, order: Sequence[str], c: str,
                    name: str, size_name: str | None = None) -> DataFrame:
    """Per group, the values of ``c`` ordered by ``order`` (NULL values kept).

    Partial lists are combined map-side; the sort runs once per group on the
    gathered structs.
    """
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      F.col(c).alias("_v"))
    out = (
        df.groupBy(*_keys(keys))
        .agg(F.array_sort(F.collect_list(packed)).alias("_items"))
        .withColumn(name, F.transform(F.col("_items"), lambda s: s["_v"]))
        .drop("_items")
    )
    if size_name:
        out = out.withColumn(size_name, F.size(F.col(name)).cast("int"))
    return out


def shared_values(df: DataFrame, value: str, row_id: str, count_name: str,
                  ids_name: str) -> DataFrame:
    """Values held by two or more distinct ``row_id``s, with those ids ascending.

    Values are first counted with a combinable aggregate; only the rows of
    shared values, normally a small share, are then gathered into lists.
    """
    pairs = df.select(value, row_id).distinct()
    shared = pairs.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (
        pairs.join(shared.select(value), on=value, how="left_semi")
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias(count_name),
             F.array_sort(F.collect_list(row_id)).alias(ids_name))
    )


# --- windows -----------------------------------------------------------------------------


def latest_per_key(df: DataFrame, keys: Keys, order: str, **extra: Column) -> DataFrame:
    """The row with the largest ``order`` per key, all columns kept.

    Written as a max over a struct led by ``order``: an algebraic aggregate
    that is combined before the shuffle, so a key with many rows costs one
    row per partition.  Ties on ``order`` are broken by the remaining columns.
    ``extra`` aggregates (``name=F.count(...)``) are computed in the same pass
    and appended.
    """
    ks = _keys(keys)
    rest = [c for c in df.columns if c not in ks and c != order]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])
    return (
        df.groupBy(*ks)
        .agg(F.max(packed).alias("_row"), *[a.alias(n) for n, a in extra.items()])
        .select(*ks, *[F.col(f"_row.{c}").alias(c) for c in [order, *rest]], *extra)
        .select(*df.columns, *extra)
    )


def assign_ordered_ids(df: DataFrame, order: Sequence[ColumnOrName], name: str = "id"
                       ) -> DataFrame:
    """Gap-free ids ``1..N`` following a total order, without a global window.

    The rows are range-partitioned and sorted by Spark; each sorted partition
    numbers its rows locally, and a small table of per-partition counts (one
    row per partition, so bounded by the partition count) gives each
    partition its starting offset.  The sorted rows are checkpointed once into
    the session's checkpoint folder, so the upstream plan runs a single time
    and both uses see the same partitions.  The order must be total (end it
    with a unique key) for the ids to be deterministic.
    """
    order_cols = [col(o) for o in order]
    sorted_df = (
        df.orderBy(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        sorted_df.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def running_aggregates(df: DataFrame, keys: Keys, order: Sequence[str], tasks: int | None = None,
                       **aggregates: tuple[Callable[[ColumnOrName], Column], Column]) -> DataFrame:
    """``df`` with aggregates over each key's rows so far, however many rows a key has.

    ``aggregates`` are ``name=(function, column)`` with ``F.sum``, ``F.min`` or
    ``F.max``, which also combine partial results.  The rows are dealt in
    ranges of key and order, so one large key spreads over several tasks.  Each
    task aggregates its own range; what earlier ranges hold of the same key is
    carried over from a table with at most one row per range.  The order must
    be total within a key.  NULL keys count as equal.  ``tasks`` (see
    :func:`tasks_for`) sets the number of ranges, else Spark's settings do.
    """
    ks = _keys(keys)
    dealt = (
        df.repartitionByRange(*([tasks] if tasks else []), *ks, *order)
        .withColumn("__range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    parts = dealt.groupBy("__range", *ks).agg(
        *[f(c).alias(f"__carried_{name}") for name, (f, c) in aggregates.items()])
    earlier = Window.partitionBy(*ks).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        F.col("__range").alias("__carried_range"), *[F.col(k).alias(f"__key{i}") for i, k in enumerate(ks)],
        F.lag(F.lit(True)).over(Window.partitionBy(*ks).orderBy("__range")).alias("__continues"),
        *[f(f"__carried_{name}").over(earlier).alias(f"__carried_{name}") for name, (f, _) in aggregates.items()]
    ).where("__continues")
    so_far = Window.partitionBy("__range", *ks).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranges = dealt.repartition(tasks, "__range", *ks) if tasks else dealt
    local = ranges.select("*", *[f(c).over(so_far).alias(name) for name, (f, c) in aggregates.items()])
    same = F.col("__range") == F.col("__carried_range")
    for i, k in enumerate(ks):
        same &= F.col(k).eqNullSafe(F.col(f"__key{i}"))

    def combined(name: str, f: Callable) -> Column:
        both = F.array(name, f"__carried_{name}")
        if f is F.sum:
            return F.coalesce(F.col(name) + F.col(f"__carried_{name}"), name, f"__carried_{name}")
        return F.array_max(both) if f is F.max else F.array_min(both)

    return local.join(F.broadcast(carried), same, "left").select(
        *df.columns, *[combined(name, f).alias(name) for name, (f, _) in aggregates.items()])


def rank_top(df: DataFrame, order: Sequence[Column], k: int, name: str = "rango"
             ) -> DataFrame:
    """The first ``k`` rows of a total order, numbered ``1..k``.

    Each partition keeps only its own best ``k`` before anything moves, so the
    final single-task step sees at most ``k`` rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- keys -------------------------------------------------------------------------------


def key_sequence_gaps(spark: SparkSession, df: DataFrame, c: str, step: int = 10,
                      name: str = "motivo") -> DataFrame:
    """Where keys break the walk ``first, first + step, ...`` of ``count`` keys.

    Walk keys that are absent give ``'missing'``; present keys that are not on
    the walk give ``'off_walk'``.  Only the two scalars ``first`` and
    ``count`` reach the driver; the walk itself is a distributed range.
    """
    keys = df.select(F.col(c)).where(F.col(c).isNotNull()).distinct()
    stats = df.agg(F.min(c).alias("first"), F.count(F.lit(1)).alias("n")).first()
    first, n = stats["first"], stats["n"]
    if first is None or n == 0:
        return spark.createDataFrame([], f"{c} bigint, {name} string")
    walk = spark.range(first, first + step * n, step).withColumnRenamed("id", c)
    missing = walk.join(keys, on=c, how="left_anti").withColumn(name, F.lit("missing"))
    on_walk = ((F.col(c) - F.lit(first)) % F.lit(step) == 0) & (
        F.col(c) < F.lit(first + step * n)) & (F.col(c) >= F.lit(first))
    off = keys.where(~on_walk).withColumn(name, F.lit("off_walk"))
    return missing.unionByName(off).select(F.col(c).cast("long"), F.col(name))


# --- row generation ------------------------------------------------------------------


def extend_schedule(last_rows: DataFrame, n_col: str, number: str, due: str,
                    step_name: str = "_i") -> DataFrame:
    """``n`` consecutive monthly rows after each input row; none when ``n <= 0``.

    Row ``i`` is numbered ``number + i`` and due ``due`` stepped ``i`` months
    with month ends kept.  The step index is left in ``step_name``.
    """
    steps = F.when(F.col(n_col) > 0, F.sequence(F.lit(1), F.col(n_col)))
    return (
        last_rows.withColumn(step_name, F.explode(steps))
        .withColumn(number, (F.col(number) + F.col(step_name)).cast("int"))
        .withColumn(due, step_months(F.col(due), F.col(step_name)))
    )
