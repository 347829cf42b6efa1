"""Near-duplicate documents by SimHash fingerprints, matched with a Golay code.

A fingerprint has 64 bits; documents are linked when at most three differ.
The bits are dealt into three segments.  Of three errors, at least two segments
get one or none, so linked fingerprints agree, up to one bit each, in some pair
of segments.  The perfect (23, 12) Golay code makes that an equality: every
segment decodes to exactly one codeword, and two segments one bit apart have
unequal parity, so it is enough that segments of odd parity are filed under the
codewords of all their neighbours, too.  Fingerprints that share a pair of
codeword numbers are candidates, and each is verified bit by bit.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table, row_key, stored
from batchrules.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
# More fingerprints than this under one key are compared in blocks.
BLOCK = 50_000
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 8 bytes of a text's SimHash: a bit is set if most shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return bytes(8)
    n = min(shingle_words, len(words))
    hashes = b"".join([xxhash.xxh64_digest(s, SEED)
                       for s in map(b" ".join, zip(*[words[i:] for i in range(n)], strict=False))])
    each = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    count = sum(np.unpackbits(each[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64)
                for i in range(0, len(each), 65536))
    return np.packbits(2 * count > len(each)).tobytes()


def _fingerprints(shingle_words: int):
    def run(batches):
        for batch in batches:
            prints = b"".join(fingerprint(t.as_py(), shingle_words) for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"),
                 pa.array(np.frombuffer(prints, ">i8").astype(np.int64))],
                ["doc_id", "row_key", "bits"])
    return run


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 23 single bits, and the error that each remainder stands for."""
    def remainder(v: int) -> int:
        for bit in range(22, 10, -1):
            if v >> bit & 1:
                v ^= GENERATOR << (bit - 11)
        return v

    single = np.array([remainder(1 << i) for i in range(23)])
    error = np.zeros(2048, np.int64)
    for i in range(23):
        for j in range(i, 23):
            for k in range(j, 23):
                bits = {i, j, k}
                error[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return single, error


def codeword(segment: np.ndarray) -> np.ndarray:
    """The number (12 bits) of the one codeword within three bits of each segment."""
    single, error = _golay()
    syndrome = np.zeros_like(segment)
    for i in range(23):
        syndrome ^= (segment >> i & 1) * single[i]
    return (segment ^ error[syndrome]) >> 11


def segment_keys(segment: np.ndarray, width: int) -> np.ndarray:
    """Codeword numbers to file each segment under: a column per key, -1 where there is none."""
    keys = np.full((len(segment), width + 1), -1, np.int64)
    keys[:, 0] = codeword(segment)
    odd = np.flatnonzero(np.bitwise_count(segment) & 1)
    for i in range(width):
        keys[odd, i + 1] = codeword(segment[odd] ^ (1 << i))
    keys.sort(axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    keys = -np.sort(-keys, axis=1)
    return keys[:, :max(1, int((keys >= 0).sum(axis=1).max(initial=1)))]


def _keys(batches):
    for batch in batches:
        bits = batch.column("bits").to_numpy(zero_copy_only=False)
        parts = [segment_keys(bits >> first & (1 << width) - 1, width) for first, width in SEGMENTS]
        for number, (p, q) in enumerate(((0, 1), (0, 2), (1, 2))):
            for i in range(parts[p].shape[1]):
                for j in range(parts[q].shape[1]):
                    a, b = parts[p][:, i], parts[q][:, j]
                    rows = np.flatnonzero((a >= 0) & (b >= 0))
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(number << 24 | a[rows] << 12 | b[rows]), pa.array(bits[rows])],
                            ["key", "bits"])


def _near(max_bits: int):
    """Links among the fingerprints of each key, in rows sorted by key.

    Every group's components are returned as stars around their smallest
    fingerprint, so a group gives fewer links than it has members.
    """
    def small(keys, bits):
        for step in range(1, len(keys)):
            same = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(same):
                break
            near = same[np.bitwise_count(bits[same] ^ bits[same + step]) <= max_bits]
            yield bits[near], bits[near + step]

    def large(bits):
        # A search that leaves found members out: close groups shrink at once.
        rest = np.unique(bits)
        while len(rest):
            found, frontier, rest = [rest[:1]], rest[:1], rest[1:]
            while len(frontier) and len(rest):
                near = np.zeros(len(rest), bool)
                for v in frontier:
                    open_ = np.flatnonzero(~near)
                    near[open_[np.bitwise_count(rest[open_] ^ v) <= max_bits]] = True
                frontier, rest = rest[near], rest[~near]
                found.append(frontier)
            members = np.concatenate(found)
            yield np.full(len(members) - 1, members.min()), members[members != members.min()]

    def links(keys, bits):
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1])])
        sizes = np.diff(np.r_[starts, len(keys)])
        for i in np.flatnonzero(sizes > 8):
            yield from large(bits[starts[i]:starts[i] + sizes[i]])
        few = np.repeat(sizes <= 8, sizes)
        yield from small(keys[few], bits[few])

    def run(batches):
        kept_keys, kept_bits = [], []
        def flush(keys, bits):
            pairs = list(links(keys, bits))
            if pairs:
                a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        for batch in batches:
            keys = batch.column("group").to_numpy(zero_copy_only=False)
            bits = batch.column("bits").to_numpy(zero_copy_only=False)
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if last or (kept_keys and len(keys) and kept_keys[-1][-1] != keys[-1]):
                yield from flush(np.concatenate([*kept_keys, keys[:last]]), np.concatenate([*kept_bits, bits[:last]]))
                kept_keys, kept_bits = [], []
            kept_keys.append(keys[last:])
            kept_bits.append(bits[last:])
        if kept_keys:
            yield from flush(np.concatenate(kept_keys), np.concatenate(kept_bits))
    return run


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all ``bits`` of ``prints`` within ``max_bits`` of each other.

    The links have the same connected components as the full set of close
    pairs, without listing every pair of a group.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the segments find at most three differing bits")
    keyed = prints.select("bits").distinct().mapInArrow(_keys, "key long, bits long")
    # A crowded key is compared block by block: each pair of blocks is a group
    # of its own, so no task needs more than two blocks in memory.
    crowded = keyed.groupBy("key").count().where(F.col("count") > block) \
        .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    grouped = keyed.join(crowded, "key", "left") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))) \
        .withColumn("group", F.when(F.col("blocks").isNull(), F.col("key")).otherwise(
            F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other"))))
    return grouped.select("group", "bits").repartition("group").sortWithinPartitions("group") \
        .mapInArrow(_near(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``keeper_key`` per row.

    ``component_id`` is the smallest ``doc_id`` of the group and ``keeper_key``
    the ``row_key`` of that document.  Texts without words (NULL and empty ones
    included) have fingerprint zero and are linked like any other.  Rows with a
    NULL ``doc_id`` take part, but a group is named after one only (by NULL) if
    it has no other.
    """
    rows = stored(docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
                  .mapInArrow(_fingerprints(shingle_words),
                              docs.select("doc_id", F.lit(0).cast("long").alias("row_key"),
                                          F.lit(0).cast("long").alias("bits")).schema), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row_key"))
    prints = rows.groupBy("bits").agg(first.alias("first"))
    components = connected_components(near_fingerprints(rows, max_bits))
    named = prints.join(components.withColumnRenamed("node", "bits"), "bits", "left") \
        .withColumn("component", F.coalesce("component", "bits"))
    keepers = named.groupBy("component").agg(F.min("first").alias("keeper"))
    lookup = named.select("bits", "component").join(keepers, "component").select("bits", "keeper")
    return rows.join(lookup, "bits").select(
        "doc_id", "row_key", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"), F.col("keeper.row_key").alias("keeper_key"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``.

    Columns are unchanged; of exact repeats of that row one stays.
    """
    keepers = near_duplicate_groups(docs).select(F.col("keeper_key").alias("__key")).distinct()
    return docs.withColumn("__key", row_key("doc_id", "text")) \
        .join(keepers, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def simhash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id")
