"""Packing of tokenized documents into sequences of a fixed length.

How many pieces there are of each length is all that a packing depends on, and
there are only ``max_length`` lengths.  So the plan is made on that histogram,
however many documents there are:

1. the gap that a piece leaves is filled exactly by one, two or three pieces,
   found by looking the gap up among the sums of the lengths still available;
   a combination is used as often as its lengths last;
2. what has no exact complement is packed best-fit, longest first.

Spark then numbers the pieces of every length and hands them their places.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchrules.llm.common import read_table, stored
from batchrules.llm.encoding import word_encoder

MAX_LENGTH = 4096
END_ID = 1
# Texts of about this many bytes are encoded together, to share their words.
PORTION_BYTES = 32_000_000


class _Lengths:
    """Available pieces by length, with the lengths' pair sums."""

    def __init__(self, counts: np.ndarray):
        self.count = counts.astype(np.int64)
        self.open = self.count > 0
        self.open[0] = False
        # pair_sums[s]: ordered pairs of available lengths that add up to s.
        self.pair_sums = np.rint(np.convolve(self.open.astype(float), self.open.astype(float)))

    def take(self, combination: tuple[int, ...]) -> int:
        """Use a combination as often as its lengths last; returns how often."""
        need = defaultdict(int)
        for length in combination:
            need[length] += 1
        times = min(int(self.count[length]) // n for length, n in need.items())
        for length, n in need.items():
            self.count[length] -= times * n
            if self.count[length] == 0:
                partners = np.flatnonzero(self.open)
                self.pair_sums[partners + length] -= 2
                self.pair_sums[2 * length] += 1
                self.open[length] = False
        return times

    def _pair(self, total: int, used: tuple[int, ...]) -> tuple[int, int] | None:
        if total < 2 or self.pair_sums[total] <= 0:
            return None
        a = np.arange(1, total // 2 + 1)
        a = a[self.open[a] & self.open[total - a]]
        if not len(a):
            return None
        for i in np.argsort(-np.minimum(self.count[a], self.count[total - a]), kind="stable"):
            pair = int(a[i]), total - int(a[i])
            if all(self.count[n] >= (*used, *pair).count(n) for n in pair):
                return pair
        return None

    def complement(self, length: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the gap exactly."""
        if self.count[gap] > (gap == length):
            return (gap,)
        if pair := self._pair(gap, (length,)):
            return pair
        thirds = np.arange(1, gap - 1)
        thirds = thirds[self.open[thirds] & (self.pair_sums[gap - thirds] > 0)]
        for third in thirds[::-1]:
            third = int(third)
            if self.count[third] > (third == length) and (pair := self._pair(gap - third, (length, third))):
                return third, *pair
        return None


def plan_packing(counts: np.ndarray) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Sequences to build from ``counts[length]`` pieces of each length.

    Returns (((length, copies), ...), times) rows.  The longest sequence is
    ``len(counts) - 1``; every piece is used exactly once.
    """
    full = len(counts) - 1
    lengths = _Lengths(np.asarray(counts))
    plan: list[tuple[tuple[tuple[int, int], ...], int]] = []
    left: list[tuple[int, int]] = []
    for length in range(full, 0, -1):
        while lengths.count[length]:
            gap = full - length
            rest = lengths.complement(length, gap) if gap else ()
            if rest is None:
                left.append((length, int(lengths.count[length])))
                lengths.take((length,))
                break
            times = lengths.take((length, *rest))
            plan.append((tuple((n, 1) for n in (length, *rest)), times))

    # Best fit of the rest: bins with the same gap and content are kept together.
    gaps: dict[int, list[list]] = defaultdict(list)
    for length, count in left:
        while count:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                fit = full // length
                bins, rest = divmod(count, fit)
                for copies, times in ((fit, bins), (rest, 1)):
                    if copies and times:
                        gaps[full - copies * length].append([((length, copies),), times])
                break
            content, bins = gaps[gap].pop()
            fit = min(gap // length, count)
            times = min(bins, count // fit)
            if times < bins:
                gaps[gap].append([content, bins - times])
            if not gaps[gap]:
                del gaps[gap]
            gaps[gap - fit * length].append([(*content, (length, fit)), times])
            count -= times * fit
    return plan + [(content, times) for same in gaps.values() for content, times in same]


def _slots(plan) -> pd.DataFrame:
    """The plan by length: pieces ranked from ``first`` on go to these sequences."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for content, times in plan:
        offset = 0
        for length, copies in content:
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]) \
        .sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset`` in sequences of ``max_length``.

    ``pieces`` has a ``length`` from 1 to ``max_length``; offsets leave no gap.
    Any other columns may be NULL or repeated, and those of the two new names
    are replaced.  An empty table gives an empty result.
    """
    own = pieces.drop("sequence_id", "offset")
    # Stored once with a row number, so that ranks cannot change between the
    # passes below, even if tasks run again.  Its upper bits name the task.
    rows = stored(own.withColumn("__row", F.monotonically_increasing_id()), "packing") \
        .withColumn("__part", F.shiftright("__row", 33))
    counts = stored(rows.groupBy("length", "__part").count(), "packing-counts")
    histogram = np.zeros(max_length + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most max_length rows
        histogram[row["length"]] = row["n"]
    slots = _slots(plan_packing(histogram))

    # Rank within a length: pieces before this part plus the place in the part,
    # so that a length shared by a third of all pieces is numbered in parallel.
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    order = Window.partitionBy("length", "__part").orderBy("__row")
    ranked = rows.withColumn("__place", F.row_number().over(order) - 1) \
        .join(starts, ["length", "__part"]) \
        .withColumn("__rank", F.col("__start") + F.col("__place")).select(*own.columns, "__rank")

    schema = own.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(_place(slots, own.columns), schema)


def _place(slots: pd.DataFrame, columns: list[str]):
    # One number orders slots by length and first rank.
    keys = (slots["length"].to_numpy(np.int64) << 44) | slots["first"].to_numpy(np.int64)
    first, copies, sequence, offset = (slots[c].to_numpy(np.int64) for c in ("first", "copies", "sequence", "offset"))

    def run(batches):
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("__rank").to_numpy(zero_copy_only=False)
            slot = np.searchsorted(keys, (length << 44) | rank, side="right") - 1
            within = rank - first[slot]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns],
                 pa.array(sequence[slot] + within // copies[slot]),
                 pa.array(offset[slot] + within % copies[slot] * length)],
                [*columns, "sequence_id", "offset"])
    return run


def _encode(tokenizer_path: str, max_length: int, columns: list[str]):
    def run(batches):
        encoder = word_encoder(tokenizer_path)
        for whole in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(whole.column("text")), 0).to_numpy())
            edges = np.unique(np.r_[0, np.searchsorted(size, np.arange(PORTION_BYTES, size[-1:].sum(), PORTION_BYTES)), len(size)])
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                batch = whole.slice(a, b - a)
                ids, tokens = encoder.encode(batch.column("text"))
                ids = np.insert(ids, np.cumsum(tokens), END_ID).astype("<u4")
                tokens += 1
                pieces = -(-tokens // max_length)
                row = np.repeat(np.arange(len(tokens)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = (np.cumsum(tokens) - tokens)[row] + number * max_length
                offsets = pa.array((4 * np.r_[begin, len(ids)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(pa.array(row)) for c in columns], pa.array(number.astype(np.int32)),
                     pa.array(number * max_length),
                     pa.Array.from_buffers(pa.binary(), len(row), [None, offsets.buffers()[1], pa.py_buffer(ids)])],
                    [*columns, "piece", "start", "token_ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """The token ids of every document, ended by id 1, in pieces of at most ``max_length``.

    One row per piece: the columns of ``docs`` without ``text``, ``piece``
    (from 0), ``start`` (ids before it) and ``token_ids`` (little-endian
    unsigned 32-bit).  NULL and empty texts are the end id alone; repeated
    rows are packed as often as they come.
    """
    own = docs.drop("text", "piece", "start", "token_ids")
    schema = own.select("*", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                        F.lit(b"").alias("token_ids")).schema
    return docs.select(*own.columns, "text").mapInArrow(_encode(tokenizer_path, max_length, own.columns), schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Place, length and checksum of every piece of ``docs``' ``doc_id`` and ``text``."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_path).select(
        "doc_id", "piece", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"))
    return pack(pieces)


def sequence_packing_query(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of ``documents`` lies in training sequences of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer)
