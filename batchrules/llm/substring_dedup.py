"""Removal of long word passages that occur anywhere else, by recompression.

Texts are rewritten in rounds, as in recompression of strings: a run of equal
symbols becomes one symbol, then neighbours whose names fall into the left and
the right half of the alphabet become one symbol.  A name is a hash of what it
stands for, so every task gives equal content equal names without a shared
dictionary.  Whether two symbols join depends only on their neighbours, so
equal passages get equal symbols, except near their ends.

Every symbol carries the range of words that decided it.  The symbols decided
inside a window of ``window`` words are therefore the same wherever the window
occurs, and the smallest of them is its anchor.  Only windows with one anchor
can be equal, so one shuffle by anchor brings all repeats together.

Frequent symbols, such as single common words, would gather more windows than a
task can hold, so they are no anchors; a window that has no other symbol is its
own anchor.  Which symbols are frequent is estimated beforehand from pieces of
the texts.  The estimate decides only where windows meet, not which are equal:

1. each task names its documents' symbols, settles repeats among its own
   documents, and sends one row per anchor with the hashes of its windows;
2. the windows of each anchor are compared, and repeated ones returned as
   ranges of words;
3. every document is joined with its ranges and cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table, row_key
from batchrules.llm.names import WordNames, mix, words_of

WINDOW_WORDS = 35
ROUNDS = 3
# Documents are compared within a task in portions of about this many words.
PORTION_WORDS = 700_000
# Bytes sent of each window's hash; the anchor tells apart the rest.  Among a
# million windows of one anchor, two unequal ones agree once in 100,000 times.
HASH_BYTES = 7

# Windows that may share an anchor, and so meet in one task.
ANCHOR_WINDOWS = 1_000_000
# A symbol counts as frequent by about this many occurrences in the pieces read.
SEEN_OFTEN = 30
PIECE_CHARS = 4096

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def recompress(names: np.ndarray, document: np.ndarray, rounds: int = ROUNDS):
    """Symbols of the last round: name, first word, and range of words that decided it.

    ``names`` are the words' names and ``document`` tells which words belong
    together.  A symbol at a document's begin or end may be decided by that
    border; its range then reaches beyond it, where no window does.
    """
    first = np.arange(len(names), dtype=np.int64)
    low, high = first, first + 1
    change = np.flatnonzero(document[1:] != document[:-1]) + 1
    sizes = np.diff(np.r_[0, change, len(names)])
    before = np.repeat(np.r_[0, change] - 1, sizes)
    after = np.repeat(np.r_[change, len(names)] + 1, sizes)
    for number in range(rounds):
        if len(names) < 2:
            break
        # Runs of one symbol: decided by the symbols around them, too.
        border = document[1:] != document[:-1]
        head = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | border])
        length = np.diff(np.r_[head, len(names)])
        tail = head + length - 1
        at_begin = np.r_[True, border][head]
        at_end = np.r_[border, True][tail]
        low = np.where(at_begin, before[first[head]], low[np.maximum(head - 1, 0)])
        high = np.where(at_end, after[first[head]], high[np.minimum(tail + 1, len(names) - 1)])
        names, first, document = names[head], first[head], document[head]
        names = np.where(length > 1, mix(names + _BASE * length.astype(np.uint64)), names)

        # Pairs of a left and a right symbol.
        right = (mix(names + np.uint64(number + 1)) >> np.uint64(63)).astype(bool)
        inner = document[1:] == document[:-1]
        pair = np.flatnonzero(~right[:-1] & right[1:] & inner)
        joined = np.zeros(len(names), bool)
        joined[pair] = True
        second = np.zeros(len(names), bool)
        second[pair + 1] = True
        # A single left symbol is decided by the next one, a single right one by the last.
        next_high = np.where(np.r_[inner, False], np.r_[high[1:], 0], after[first])
        last_low = np.where(np.r_[False, inner], np.r_[0, low[:-1]], before[first])
        new_high = np.where(~right, next_high, high)
        new_low = np.where(right & ~second, last_low, low)
        renamed = names.copy()
        renamed[pair] = mix(mix(names[pair]) + names[pair + 1])
        names, first, document = renamed[~second], first[~second], document[~second]
        low, high = new_low[~second], new_high[~second]
    return names, first, low, high


def _smallest_in_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position of the first smallest value in each non-empty range."""
    level = np.arange(len(values))
    best = np.zeros(len(start), np.int64)
    size = end - start
    step = 1
    while len(level):
        mine = np.flatnonzero((size >= step) & (size < 2 * step))
        if len(mine):
            a, b = level[start[mine]], level[end[mine] - step]
            best[mine] = np.where(values[b] < values[a], b, a)
        if step >= size.max(initial=0) or len(level) <= step:
            break
        a, b = level[:-step], level[step:]
        level = np.where(values[b] < values[a], b, a)
        step *= 2
    return best


def anchored_windows(names: np.ndarray, document: np.ndarray, window: int, frequent: np.ndarray):
    """For every window inside one document: first word, hash, anchor's name and distance.

    ``frequent`` are the sorted names of symbols that are no anchors.
    """
    n = len(names)
    start = np.arange(max(0, n - window + 1), dtype=np.int64)
    start = start[document[start] == document[start + window - 1]]
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, _BASE | np.uint64(1))])
    total = np.r_[np.uint64(0), np.add.accumulate(names * power[:n])]
    # Divided by the power of the first word, so that equal windows agree.
    inverse = np.uint64(pow(int(_BASE | np.uint64(1)), -1, 1 << 64))
    down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, inverse)])
    hashes = mix((total[start + window] - total[start]) * down[start])

    symbols, first, low, high = recompress(names, document)
    a = np.searchsorted(low, start, side="left")
    b = np.searchsorted(high, start + window, side="right")
    anchor, distance = hashes.copy(), np.zeros(len(start), np.int64)
    certain = np.flatnonzero(b > a)
    rank = mix(symbols)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, symbols), len(frequent) - 1)
        rank[frequent[at] == symbols] = _LAST
    best = _smallest_in_ranges(rank, a[certain], b[certain])
    rare = rank[best] != _LAST
    certain, best = certain[rare], best[rare]
    anchor[certain] = symbols[best]
    distance[certain] = first[best] - start[certain]
    return start, hashes, anchor, distance


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are the first of their kind."""
    order = np.argsort(keys, kind="stable")
    head = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(keys) else np.zeros(0, bool)
    sizes = np.diff(np.r_[np.flatnonzero(head), len(keys)])
    many, first = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    many[order] = np.repeat(sizes > 1, sizes)
    first[order[head]] = True
    return many, first


def _ranges(row: np.ndarray, start: np.ndarray, window: int):
    """Joined word ranges (row, from, to) that windows of each row cover."""
    if not len(row):
        return row, start, start
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    head = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] > start[:-1] + 1)])
    tail = np.r_[head[1:], len(row)] - 1
    return row[head], start[head], start[tail] + window


ROWS = "anchor long, row_key long, start int, hashes binary"


def _symbol_counts(batches):
    """How often each symbol occurs in the pieces of a batch."""
    name = WordNames()
    for batch in batches:
        pieces = [words_of(text.as_py()) for text in batch.column("piece")]
        names = name([word for piece in pieces for word in piece])
        symbols = recompress(names, np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]))[0] if len(names) else names
        symbols, uses = np.unique(symbols, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(symbols.view(np.int64)), pa.array(uses)], ["symbol", "uses"])


def frequent_symbols(docs: DataFrame, window: int, anchor_windows: int) -> np.ndarray:
    """Sorted names of the symbols that could anchor more than about ``anchor_windows`` windows.

    An occurrence anchors at most ``window`` windows.  Pieces are chosen from all
    places of all texts, as many as it takes to see such a symbol ``SEEN_OFTEN`` times.
    """
    occurrences = max(1, anchor_windows // window)
    every = max(1, occurrences // SEEN_OFTEN)
    numbers = F.sequence(F.lit(0), F.floor(F.length("text") / PIECE_CHARS).cast("int"))
    chosen = F.filter(numbers, lambda i: F.pmod(F.xxhash64(F.col("row"), i), F.lit(every)) == 0)
    pieces = docs.select("text", F.monotonically_increasing_id().alias("row")).select(F.explode(
        F.transform(chosen, lambda i: F.substring(F.col("text"), i * PIECE_CHARS + 1, F.lit(PIECE_CHARS)))).alias("piece"))
    found = pieces.mapInArrow(_symbol_counts, "symbol long, uses long").groupBy("symbol") \
        .agg(F.sum("uses").alias("uses")).where(F.col("uses") >= max(1, occurrences // every)).select("symbol").toArrow()
    return np.sort(found.column("symbol").to_numpy().view(np.uint64))


def _anchors(window: int, frequent: np.ndarray):
    """Per portion of documents: rows to compare by anchor, and ranges settled already.

    A settled range has no hashes; ``start`` and ``anchor`` are its two ends.
    """
    name = WordNames()

    def portion(keys, words, sizes):
        names = name(words)
        document = np.repeat(np.arange(len(sizes)), sizes)
        begin = np.r_[0, np.cumsum(sizes)]
        start, hashes, anchor, distance = anchored_windows(names, document, window, frequent)
        many, first = _repeated(hashes)
        doc = document[start]
        row, low, high = _ranges(doc[many], (start - begin[doc])[many], window)
        yield pa.RecordBatch.from_arrays(
            [pa.array(high.astype(np.int64)), pa.array(keys[row]), pa.array(low.astype(np.int32)),
             pa.array([None] * len(row), pa.binary())], ["anchor", "row_key", "start", "hashes"])

        # One row per stretch of windows with the same anchor occurrence.
        start, hashes, anchor, doc = start[first], hashes[first], anchor[first], doc[first]
        place = start + distance[first]
        head = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1])
                                    | (start[1:] != start[:-1] + 1)]) if len(start) else np.zeros(0, np.int64)
        offsets = pa.array((HASH_BYTES * np.r_[head, len(start)]).astype(np.int32))
        hashes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
        data = pa.Array.from_buffers(pa.binary(), len(head), [None, offsets.buffers()[1], pa.py_buffer(hashes.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[head].view(np.int64)), pa.array(keys[doc[head]]),
             pa.array((start - begin[doc])[head].astype(np.int32)), data],
            ["anchor", "row_key", "start", "hashes"])

    def run(batches):
        keys, words, sizes = [], [], []
        for batch in batches:
            for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text"), strict=True):
                own = words_of(text.as_py())
                if len(own) >= window:
                    keys.append(key)
                    words += own
                    sizes.append(len(own))
                if len(words) >= PORTION_WORDS:
                    yield from portion(np.array(keys, np.int64), words, np.array(sizes))
                    keys, words, sizes = [], [], []
        if keys:
            yield from portion(np.array(keys, np.int64), words, np.array(sizes))
    return run


def _compare(window: int):
    """Ranges repeated among rows that come sorted by anchor; settled ones pass through."""
    def settle(rows):
        table = pa.Table.from_batches(rows)
        hashes = table.column("hashes").combine_chunks()
        key = table.column("row_key").to_numpy()
        start = table.column("start").to_numpy().astype(np.int64)
        sizes = pc.binary_length(hashes).to_numpy(zero_copy_only=False) // HASH_BYTES
        values = np.zeros((sizes.sum(), 8), np.uint8)
        values[:, :HASH_BYTES] = np.frombuffer(b"".join(hashes.to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        values = mix(values.view(np.uint64).ravel() + mix(np.repeat(table.column("anchor").to_numpy().view(np.uint64), sizes)))
        row = np.repeat(np.arange(len(key)), sizes)
        within = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        many, _ = _repeated(values)
        row, low, high = _ranges(row[many], (start[row] + within)[many], window)
        return pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(low.astype(np.int32)),
                                           pa.array(high.astype(np.int32))], ["row_key", "low", "high"])

    def run(batches):
        held = []
        for batch in batches:
            settled = batch.filter(pc.is_null(batch.column("hashes")))
            if len(settled):
                yield pa.RecordBatch.from_arrays(
                    [settled.column("row_key"), settled.column("start"),
                     settled.column("anchor").cast(pa.int32())], ["row_key", "low", "high"])
            batch = batch.filter(pc.is_valid(batch.column("hashes")))
            if not len(batch):
                continue
            anchors = batch.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last or held and held[-1].column("anchor")[-1].as_py() != anchors[-1]:
                yield settle([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield settle(held)
    return run


def window_rows(docs: DataFrame, window: int = WINDOW_WORDS, anchor_windows: int = ANCHOR_WINDOWS) -> DataFrame:
    """The rows of ``_anchors``, with at most about ``anchor_windows`` distinct windows under one anchor."""
    frequent = frequent_symbols(docs, window, anchor_windows)
    return docs.select(row_key("doc_id", "text").alias("row_key"), "text").mapInArrow(_anchors(window, frequent), ROWS)


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS, anchor_windows: int = ANCHOR_WINDOWS) -> DataFrame:
    """Ranges of words (``row_key``, ``low``, ``high``) covered by repeated windows."""
    rows = window_rows(docs, window, anchor_windows)
    task = F.when(F.col("hashes").isNull(), F.col("row_key")).otherwise(F.col("anchor"))
    return rows.withColumn("task", task).repartition("task").drop("task") \
        .sortWithinPartitions("anchor").mapInArrow(_compare(window), "row_key long, low int, high int")


def _cut(columns: list[str]):
    def run(batches):
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("__ranges"), strict=True):
                words = words_of(text.as_py())
                rest, at = [], 0
                for r in sorted((r["low"], r["high"]) for r in ranges.as_py() or ()):
                    rest += words[at:r[0]]
                    at = max(at, r[1])
                rest += words[at:]
                kept.append(b" ".join(rest).decode("utf-8", "surrogatepass"))
                n_words.append(len(words))
                n_removed.append(len(words) - len(rest))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], [*columns, "kept_text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Words are what white space separates.  A word is removed if some window of
    ``window`` words that covers it also starts anywhere else, in the same or
    another document; windows are judged on the texts as given.  The words kept
    are joined by one blank.  NULL and empty texts have no words.  A repeated
    row counts as another place where its words occur, whatever its ``doc_id``.
    Columns of the three new names are replaced.
    """
    own = docs.drop("kept_text", "n_words", "n_removed")
    ranges = repeated_ranges(docs, window).groupBy("row_key") \
        .agg(F.collect_list(F.struct("low", "high")).alias("__ranges")).withColumnRenamed("row_key", "__key")
    schema = own.select("*", F.lit("").alias("kept_text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_removed")).schema
    return own.withColumn("__key", row_key("doc_id", "text")).join(ranges, "__key", "left").drop("__key") \
        .mapInArrow(_cut(own.columns), schema)


def substring_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: words, words in repeated passages, digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
