"""Document fingerprints by MinHash, and groups of near-duplicate documents.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions, one
byte of the smallest hash among the document's shingles of five words.  Two
documents agree on a byte about as often as the share of shingles they have in
common, so fingerprints alone tell how alike documents are.

To find all near-duplicates, fingerprints are cut into bands.  Documents that
agree on a whole band are candidates; these meet once, with their texts, and the
exact Jaccard similarity of their shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchrules.llm.bloom import possible_matches
from batchrules.llm.common import stored
from batchrules.operators.graph import connected_components
from batchrules.llm.names import WordNames, mix, words_of

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
PERMUTATIONS = 120
# Documents of similarity 0.8 share a band with probability 0.9999.
BAND_BYTES = 5
# Characters compared at once; larger groups of candidates are compared part by part.
PART_CHARS = 20_000_000
# Characters hashed at once, few enough for a processor's cache.
SLICE_CHARS = 400_000
SEED = 11

_RANDOM = np.random.default_rng(SEED)
FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str | None], name: WordNames) -> tuple[np.ndarray, np.ndarray]:
    """Names of all shingles of the texts in a row, and how many each text has.

    A text of fewer words has one shingle, the whole sequence, even if it is empty.
    """
    words = [words_of(text) for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    names = np.r_[name([w for own in words for w in own]), np.zeros(SHINGLE_WORDS, np.uint64)]
    counts = np.maximum(sizes - SHINGLE_WORDS + 1, 1)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(np.cumsum(sizes) - sizes, counts) + first
    left = np.repeat(sizes, counts) - first
    out = np.zeros(len(place), np.uint64)
    for i in range(SHINGLE_WORDS):
        out = np.where(left > i, mix(out * _BASE + names[np.minimum(place + i, len(names) - 1)] + np.uint64(1)), out)
    return out, counts


def signatures(texts: list[str | None], name: WordNames) -> np.ndarray:
    """Fingerprints of the texts: ``PERMUTATIONS`` bytes each."""
    out = np.zeros((len(texts), PERMUTATIONS), np.uint8)
    if texts:
        found, counts = shingles(texts, name)
        begin = np.cumsum(counts) - counts
        hashes = np.empty_like(found)
        for i, (factor, shift) in enumerate(zip(FACTORS, SHIFTS, strict=True)):
            np.multiply(found, factor, out=hashes)
            hashes += shift
            # The lowest hash is small by choice; its middle bits are not.
            out[:, i] = np.minimum.reduceat(hashes, begin) >> np.uint64(16) & np.uint64(255)
    return out


def _slices(column: pa.Array):
    """The texts of a column in lists that hold about ``SLICE_CHARS`` characters each."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py())
        size += len(texts[-1] or "")
        if size >= SLICE_CHARS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def fingerprint_texts(rows: DataFrame, columns: Mapping[str, str], then: Callable | None = None,
                      then_schema: str | None = None) -> DataFrame:
    """``rows`` with text columns replaced by their fingerprints (binary) under new names.

    Equal texts have equal fingerprints; NULL is an empty text.  Rows keep their
    order and their tasks.  ``then`` is applied to the resulting Arrow batches of
    each task, in the same Python worker, and gives rows of ``then_schema``.
    """
    others = [c for c in rows.columns if c not in columns]
    schema = rows.select(*others, *[F.lit(b"").alias(c) for c in columns.values()]).schema

    def run(batches):
        name = WordNames()
        for batch in batches:
            column = {c: batch.column(i) for i, c in enumerate(batch.schema.names)}
            prints = [pa.array([p.tobytes() for texts in _slices(column[c]) for p in signatures(texts, name)], pa.binary())
                      for c in columns]
            yield pa.RecordBatch.from_arrays([*[column[c] for c in others], *prints], schema.names)

    if then is None:
        return rows.mapInArrow(run, schema)
    return rows.mapInArrow(lambda batches: then(run(batches)), then_schema)


def likeness(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1, of each fingerprint in ``a`` and its partner in ``b``."""
    x, y = (np.frombuffer(b"".join(prints), np.uint8).reshape(-1, PERMUTATIONS) for prints in (a, b))
    # Unequal hashes share a byte by chance once in 256.
    return np.maximum(0.0, ((x == y).mean(axis=1) * 256 - 1) / 255)


def _verify(min_similarity: float):
    """Links of a group's members to the first of their component, by exact similarity."""
    def run(table: pa.Table) -> pa.Table:
        found, counts = shingles(table.column("text").to_pylist(), WordNames())
        owner = np.repeat(np.arange(len(counts)), counts)
        # Distinct shingles of each text, those of small texts first.
        _, number = np.unique(found, return_inverse=True)
        pairs = np.unique(owner * (number.max() + 1) + number)
        owner, number = pairs // (number.max() + 1), pairs % (number.max() + 1)
        sizes = np.bincount(owner, minlength=len(counts))
        order = np.argsort(sizes, kind="stable")
        begin = np.r_[0, np.cumsum(sizes)]
        held = np.concatenate([number[begin[i]:begin[i + 1]] for i in order])
        size = sizes[order]
        begin = np.r_[0, np.cumsum(size)]
        mark = np.zeros(number.max() + 1, bool)
        label = np.arange(len(order))
        for i in range(len(order) - 1):
            # Larger texts that are not much larger; members of one component need no more links.
            last = np.searchsorted(size, size[i] / min_similarity + 1e-9, side="right")
            others = np.flatnonzero(label[i + 1:last] != label[i]) + i + 1
            if not len(others):
                continue
            first = np.cumsum(size[others]) - size[others]
            at = np.arange(size[others].sum()) + np.repeat(begin[others] - first, size[others])
            own = held[begin[i]:begin[i + 1]]
            mark[own] = True
            common = np.add.reduceat(mark[held[at]].astype(np.int64), first)
            mark[own] = False
            near = common >= min_similarity * (size[i] + size[others] - common) - 1e-9
            joined = np.unique(np.r_[label[i], label[others][near]])
            label[np.isin(label, joined)] = joined[0]
        linked = np.flatnonzero(label != np.arange(len(label)))
        ids = table.column("node")
        return pa.table({"a": ids.take(pa.array(order[linked])), "b": ids.take(pa.array(order[label[linked]]))})
    return run


def near_duplicates(docs: DataFrame, prints: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest ``doc_id`` among its near-duplicates, itself included.

    ``docs`` has ``doc_id`` and ``text``; ``prints`` has ``doc_id``, the text's
    ``digest`` (any hash that tells texts apart) and its ``fingerprint``.
    Documents are linked if their shingles have a Jaccard similarity of
    ``min_similarity`` or more.  Equal texts are one class from the start and
    only one of them is compared.  Rows with a NULL ``doc_id`` stand alone.
    """
    classes = stored(prints.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min("fingerprint").alias("fingerprint")),
                     "text-classes")
    bands = classes.where("node is not null").select("node", F.explode(F.array(
        *[F.concat(F.lit(f"{i} "), F.hex(F.substring("fingerprint", i * BAND_BYTES + 1, BAND_BYTES)))
          for i in range(PERMUTATIONS // BAND_BYTES)])).alias("band")).select("node", F.xxhash64("band").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    # Whoever shares bands, directly or through others, is compared in one group.
    groups = stored(connected_components(bands.join(shared, "band").select("node", "first")), "candidate-groups")
    texts = possible_matches(docs.select(F.col("doc_id").alias("node"), "text"), "node", groups)
    candidates = stored(texts.join(groups, "node"), "candidate-texts")
    parts = candidates.groupBy("component").agg(
        F.ceil(F.sum(F.length("text") + 1) / PART_CHARS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # Every two parts of a large group meet in one task.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != own) | (F.col("parts") == 1))
    links = candidates.join(parts, "component") \
        .select("component", "node", "text", own.alias("own"), F.explode(others).alias("other")) \
        .groupBy("component", F.least("own", "other"), F.greatest("own", "other")) \
        .applyInArrow(_verify(min_similarity), f"a {_type(docs)}, b {_type(docs)}")
    found = connected_components(links)
    named = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return prints.select("doc_id", "digest").join(named, "digest") \
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def _type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def same_text(text: str) -> Column:
    """A digest that tells the texts of a column apart; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
