"""Grouping of misspelt words under the spelling that is far more common.

Words are points whose coordinates count their letters.  One inserted, deleted
or replaced letter moves a point by at most one letter more and one fewer, an L1
distance of at most two.  K-d trees over the counts therefore find all possible
variants of a word: a branch is pruned once its box needs more letters gained or
lost than one edit gives.  Words of one length make a tree, searched by words of
the same length and of one letter more or fewer, and the order of letters
decides.

The top of each tree deals words to tasks, with its splits taken from a bounded
sample; they decide where words meet, not which are near.  Inside a task the
tree goes on down to a few words a leaf.  Pairs are never returned: a task
adds up how many words are near each word, and which of them is most frequent.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchrules.llm.common import lower_ascii, stored

MIN_CHARS = 7
MIN_COUNT = 2
# A spelling counts as the right one of a near word this many times rarer.
RATIO = 10
# Words of one tree that a task compares with their neighbours.
CELL_WORDS = 100_000
# Words from which the splits between tasks are chosen.
SAMPLE_WORDS = 200_000
LEAF_WORDS = 8
# Letters are counted under their code modulo this number, which keeps the bound.
LETTERS = 32
PAIRS_AT_ONCE = 500_000
MAX_COUNTED = 500_000


def _count_words(min_chars: int):
    run_of_letters = re.compile(f"[A-Za-zÀ-ÿ]{{{min_chars},}}")

    def run(batches):
        counts: Counter[str] = Counter()

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                counts.update(run_of_letters.findall(text.as_py() or ""))
                if len(counts) > MAX_COUNTED:
                    yield flush()
        yield flush()
    return run


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of every word of ``text`` with enough letters and occurrences.

    Words are unbroken runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case.  NULL and empty texts have none; repeated rows count repeatedly.
    """
    return docs.select("text").mapInArrow(_count_words(min_chars), "word string, n long") \
        .groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    counts = np.zeros((len(codes), LETTERS), np.int32)
    for column in codes.T:
        counts[np.arange(len(codes)), column % LETTERS] += 1
    return counts


class LetterTree:
    """A k-d tree over letter counts; ``leaves`` are the rows of the points in each leaf."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: int):
        """A leaf's number, or (letter, most in the first branch, first branch, second branch)."""
        own = counts[rows]
        spread = own.var(axis=0) if len(rows) > leaf_size else np.zeros(1)
        if not spread.any():
            self.leaves.append(rows)
            return len(self.leaves) - 1
        letter = int(spread.argmax())
        value = min(int(np.median(own[:, letter])), int(own[:, letter].max()) - 1)
        few = own[:, letter] <= value
        return letter, value, *(self._grow(counts, rows[side], leaf_size) for side in (few, ~few))

    def reach(self, counts: np.ndarray, gained: int, lost: int):
        """(leaf, rows of ``counts``) where points with so many letters more and fewer can lie."""
        start = [np.full(len(counts), n) for n in (gained, lost)]
        todo = [(self.root, np.arange(len(counts)), *start, {}, {})]
        while todo:
            node, rows, gain, loss, least, most = todo.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, value, few, many = node
            own = counts[rows, letter]
            # What the box costs on this letter, less what it has cost so far.
            left = loss - np.maximum(own - value, 0)
            if letter in most:
                left += np.maximum(own - most[letter], 0)
            ok = left >= 0
            todo.append((few, rows[ok], gain[ok], left[ok], least, {**most, letter: value}))
            left = gain - np.maximum(value + 1 - own, 0) + np.maximum(least.get(letter, 0) - own, 0)
            ok = left >= 0
            todo.append((many, rows[ok], left[ok], loss[ok], {**least, letter: value + 1}, most))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by exactly one inserted, deleted or replaced letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    # Equal up to the extra letter, and equal after it.
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1)
    return (before | (short == long[:, 1:])).all(axis=1)


# Letters a near word has more and fewer, by how much longer it is.
EDITS = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}


def _by_length(words: list[str]):
    """(length, positions) of words of each length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(sizes).tolist():
        yield length, np.flatnonzero(sizes == length)


def _deal(trees: dict[int, LetterTree]):
    """A row for every word and cell that can hold near words; ``own`` marks the word's own cell."""
    def run(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, at in _by_length(words):
                counts = letter_counts(_codes([words[i] for i in at], length))
                for longer, edit in EDITS.items():
                    if (tree := trees.get(length + longer)) is None:
                        continue
                    home = np.full(len(at), -1)
                    if not longer:
                        for cell, rows in tree.reach(counts, 0, 0):
                            home[rows] = cell
                    for cell, rows in tree.reach(counts, *edit):
                        taken = pa.array(at[rows])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), length + longer)), pa.array(np.full(len(rows), cell)),
                             pa.array(home[rows] == cell), *[batch.column(c).take(taken) for c in ("word", "n")]],
                            ["length", "cell", "own", "word", "n"])
    return run


def _search(table: pa.Table) -> pa.Table:
    """How many words of a cell are near each word that was sent there, and the most frequent one."""
    # The most frequent words first, and of equally frequent ones the first in order.
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    words, own = table.column("word").to_pylist(), table.column("own").to_numpy()
    length = table.column("length")[0].as_py()
    points = np.flatnonzero(own)
    codes = _codes([words[i] for i in points], length)
    tree = LetterTree(letter_counts(codes), LEAF_WORDS)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    for size, asking in _by_length(words):
        asked = _codes([words[i] for i in asking], size)

        def verify(pairs, asking=asking, asked=asked):
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            good = one_edit_apart(asked[a], codes[b])
            a, b = asking[a[good]], points[b[good]]
            near[:] += np.bincount(a, minlength=len(near))
            np.minimum.at(best, a, b)

        pairs, held = [], 0
        for leaf, rows in tree.reach(letter_counts(asked), *EDITS[length - size]):
            inside = tree.leaves[leaf]
            pairs.append((np.repeat(rows, len(inside)), np.tile(inside, len(rows))))
            held += len(rows) * len(inside)
            if held >= PAIRS_AT_ONCE:
                verify(pairs)
                pairs, held = [], 0
        if pairs:
            verify(pairs)

    found = np.flatnonzero(near)
    return pa.table({"word": table.column("word").take(pa.array(found)), "n_near": pa.array(near[found]),
                     "best": table.column("word").take(pa.array(best[found])),
                     "best_n": table.column("n").take(pa.array(best[found]))})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``best``, ``best_n``) where there is one.

    ``words`` has distinct ``word`` and ``n``.  Words are near if they differ by
    exactly one inserted, deleted or replaced letter; of equally frequent ones
    the first in code-point order is ``best``.
    """
    # One row per word length.
    sizes = dict(words.groupBy(F.length("word")).count().collect())
    every = max(1, sum(sizes.values()) // SAMPLE_WORDS)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toArrow()["word"].to_pylist()
    trees = {size: LetterTree(np.zeros((0, LETTERS), np.int32), 1) for size in sizes}
    for size, at in _by_length(sample):
        trees[size] = LetterTree(letter_counts(_codes([sample[i] for i in at], size)), max(1, cell_words // every))
        trees[size].leaves = []  # only the splits are sent to the tasks
    return words.mapInArrow(_deal(trees), "length long, cell long, own boolean, word string, n long") \
        .groupBy("length", "cell").applyInArrow(_search, "word string, n_near long, best string, best_n long") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                             F.min(F.struct((-F.col("best_n")).alias("order"), "best")).alias("first")) \
        .select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.order")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, of every word with a form.

    Every form is at least ``ratio`` times as frequent as its word, so chains are
    short; each round doubles the steps taken.
    """
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_forms(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                   ratio: float = RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """The likely right spelling of every word of ``docs``' column ``text``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  A
    word's ``form`` is its most frequent near word if that is at least ``ratio``
    (over 1) times as frequent, else NULL.  ``root`` follows forms to the last
    one and is the word itself without any.  ``count_words`` says what words
    are; an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    words = stored(count_words(docs, min_chars, min_count), "words")
    right = F.col("best_n") >= ratio * F.col("n")
    forms = stored(words.join(near_words(words, cell_words), "word", "left").select(
        "word", F.when(right, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(right, F.col("best_n")).alias("form_n")), "word-forms")
    return forms.join(_roots(forms), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
