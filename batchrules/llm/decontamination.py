"""Training documents that hold items of a benchmark, by BM25 retrieval and overlap.

The benchmark is the index and every passage of the corpus a query.  A
passage's score for an item is BM25, divided by the score that the item's own
text reaches, so one threshold fits short and long items.  As in block-max
WAND, upper bounds come first: words carry the largest weight they have in any
item, then in each block of items, and only the blocks whose bound reaches the
threshold are scored exactly.  Every pair found is verified: the item's
question and its answer must both be in the document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table, row_key, stored
from batchrules.llm.encoding import slices

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
# Items of one block share upper bounds.
BLOCK_ITEMS = 16
# The index of this many items is sent to every task; a larger benchmark is
# searched in several such parts.
INDEX_ITEMS = 20_000

_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats hashing on numbers that come nearly sorted."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """An item's words before its last sentence, and those of its last sentence.

    An item of one sentence is halved.
    """
    sentences = [w for s in re.split(r"(?<=[.!?])\s+", text or "") if (w := _words(s))]
    if len(sentences) > 1:
        return [w for s in sentences[:-1] for w in s], sentences[-1]
    words = sentences[0] if sentences else []
    return words[:len(words) // 2], words[len(words) // 2:]


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    n = min(SHINGLE_WORDS, len(words))
    return set(zip(*[words[i:] for i in range(n)], strict=False)) if n else set()


@dataclass
class ItemStatistics:
    """What BM25 needs to know of a whole benchmark: items, their words, and items that hold each word."""

    items: int
    words: int
    holders: dict[str, int]


def _item_words(batches):
    """Items that hold each word, by part; a NULL word carries the items and words of a part."""
    for batch in batches:
        held: dict[tuple, int] = {}
        sizes: dict[int, list[int]] = {}
        for part, text in zip(batch.column("part").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if words := _words(text):
                size = sizes.setdefault(part, [0, 0])
                size[0] += 1
                size[1] += len(words)
                for word in set(words):
                    held[part, word] = held.get((part, word), 0) + 1
        rows = [(p, w, n, 0) for (p, w), n in held.items()] + [(p, None, *size) for p, size in sizes.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.string(), pa.int64(), pa.int64()),
                                                strict=True)], ["part", "word", "items", "words"])


def part_statistics(items: DataFrame) -> list[ItemStatistics]:
    """For each ``part`` of the items: figures of the whole benchmark for the words that the part holds."""
    found = items.select("part", "text").mapInArrow(_item_words, "part int, word string, items long, words long") \
        .groupBy("part", "word").agg(F.sum("items").alias("items"), F.sum("words").alias("words"))
    found = stored(found, "item-words")
    everywhere = found.where("word is not null").groupBy("word").agg(F.sum("items").alias("holders"))
    total = found.where("word is null").agg(F.sum("items"), F.sum("words")).first()
    held = found.where("word is not null").select("part", "word").join(everywhere, "word")
    parts = items.agg(F.max("part")).first()[0] or 0
    return [ItemStatistics(total[0] or 0, total[1] or 0, dict(held.where(F.col("part") == p).select("word", "holders").collect()))
            for p in range(parts + 1)]


@dataclass
class ItemIndex:
    """Inverted index of benchmark items with BM25 impacts and their upper bounds."""

    items: list
    questions: list = field(default_factory=list)
    answers: list = field(default_factory=list)
    terms: dict = field(default_factory=dict)
    longest: int = 1

    @classmethod
    def build(cls, rows: list[tuple[int, str]], all_items: ItemStatistics | None = None) -> ItemIndex:
        """Index (item_id, text) rows; items without words are left out.

        Word weights follow ``all_items``, the benchmark the rows are a part of, or
        the rows themselves.
        """
        rows = [(i, w, t) for i, t in rows if (w := _words(t))]
        index = cls([i for i, _, _ in rows])
        counts: list[dict[str, int]] = []
        documents: dict[str, int] = {}
        for _, words, text in rows:
            question, answer = question_and_answer(text)
            index.questions.append(_shingles(question))
            index.answers.append(_shingles(answer))
            own: dict[str, int] = {}
            for w in words:
                own[w] = own.get(w, 0) + 1
            counts.append(own)
            for w in own:
                documents[w] = documents.get(w, 0) + 1
        every = all_items or ItemStatistics(len(rows), sum(len(w) for _, w, _ in rows), documents)
        mean = every.words / max(1, every.items)
        index.longest = max((len(w) for _, w, _ in rows), default=1)
        index.terms = {w: n for n, w in enumerate(documents)}
        n = len(rows)
        idf = {w: np.log(1 + (every.items - (d := every.holders[w]) + 0.5) / (d + 0.5)) for w in documents}
        postings = []
        for item, own in enumerate(counts):
            norm = K1 * (1 - B + B * len(rows[item][1]) / mean)
            impact = {w: idf[w] * c * (K1 + 1) / (c + norm) for w, c in own.items()}
            whole = sum(impact.values())
            postings += [(index.terms[w], item, x / whole) for w, x in impact.items()]
        postings.sort()
        index.term_of = np.array([p[0] for p in postings], np.int64)
        index.item_of = np.array([p[1] for p in postings], np.int64)
        index.impact = np.array([p[2] for p in postings])
        index.first = np.searchsorted(index.term_of, np.arange(len(index.terms) + 1))
        # Upper bounds: a term's largest impact anywhere and in each block.
        blocks = -(-max(1, n) // BLOCK_ITEMS)
        index.bound = np.zeros(len(index.terms))
        np.maximum.at(index.bound, index.term_of, index.impact)
        index.blocks = blocks
        pairs = index.term_of * blocks + index.item_of // BLOCK_ITEMS
        index.block_keys, where = np.unique(pairs, return_inverse=True)
        index.block_bound = np.zeros(len(index.block_keys))
        np.maximum.at(index.block_bound, where, index.impact)
        index.block_first = np.searchsorted(index.block_keys, np.arange(len(index.terms) + 1) * blocks)
        return index

    @staticmethod
    def _postings(first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all postings of some terms, and which term each is of."""
        size = first[terms + 1] - first[terms]
        row = np.repeat(np.arange(len(terms)), size)
        return np.repeat(first[terms] - np.cumsum(size) + size, size) + np.arange(len(row)), row

    def retrieve(self, passage: np.ndarray, terms: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(passage, item) pairs that reach the threshold, from sorted distinct (passage, term) pairs."""
        change = np.r_[True, passage[1:] != passage[:-1]] if len(passage) else np.zeros(0, bool)
        passages, number = passage[change], np.cumsum(change) - 1
        posting, row = self._postings(self.block_first, terms)
        block = number[row] * self.blocks + self.block_keys[posting] % self.blocks
        bound = np.bincount(block, self.block_bound[posting], len(passages) * self.blocks)
        promising = np.flatnonzero(bound >= threshold)

        reached = np.zeros(len(passages), bool)
        reached[promising // self.blocks] = True
        mine = reached[number]
        posting, row = self._postings(self.first, terms[mine])
        row = number[mine][row]
        inside = bound[row * self.blocks + self.item_of[posting] // BLOCK_ITEMS] >= threshold
        posting, row = posting[inside], row[inside]
        pairs, where = np.unique(row * len(self.items) + self.item_of[posting], return_inverse=True)
        pairs = pairs[np.bincount(where, self.impact[posting], len(pairs)) >= threshold]
        return passages[pairs // max(1, len(self.items))], pairs % max(1, len(self.items))

    def search(self, texts: list[str | None], threshold: float = THRESHOLD,
               overlap: float = OVERLAP) -> list[tuple]:
        """(text number, item_id, share of the question, share of the answer) of all items in texts."""
        words = [_words(text) for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        get = self.terms.get
        terms = np.array([get(w, -1) for own in words for w in own], np.int64)
        known = np.flatnonzero(terms >= 0)
        if not len(known):
            return []
        # Texts are cut into stretches as long as the longest item; a passage is
        # two neighbouring stretches, so every item lies whole in one of them.
        stretches = -(-sizes // self.longest)
        text_of = np.repeat(np.arange(len(sizes)), stretches + 1)
        begin = np.repeat(np.cumsum(stretches + 1) - stretches - 1, sizes)
        place = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        stretch = begin[known] + place[known] // self.longest
        distinct = _distinct(stretch * len(self.terms) + terms[known])
        stretch, terms = distinct // len(self.terms), distinct % len(self.terms)
        bound = np.bincount(stretch, self.bound[terms], len(text_of) + 1)
        passage = bound[:-1] + bound[1:] >= threshold
        both = _distinct(np.concatenate([
            (stretch * len(self.terms) + terms)[passage[stretch]],
            ((stretch - 1) * len(self.terms) + terms)[(stretch > 0) & passage[stretch - 1]]]))
        found, item = self.retrieve(both // len(self.terms), both % len(self.terms), threshold)

        hits = []
        for number in np.unique(text_of[found]):
            own = words[number]
            shingles: dict[int, set] = {}
            for i in np.unique(item[text_of[found] == number]):
                shares = []
                for part in (self.questions[i], self.answers[i]):
                    n = len(next(iter(part), ()))
                    if n not in shingles:
                        shingles[n] = set(zip(*[own[k:] for k in range(n)], strict=False))
                    shares.append(len(part & shingles[n]) / len(part) if part else 1.0)
                if min(shares) >= overlap:
                    hits.append((int(number), self.items[i], *shares))
        return hits


def _search(index: ItemIndex, threshold: float, overlap: float):
    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                if hits := index.search(texts[a:b], threshold, overlap):
                    rows, items, questions, answers = zip(*hits, strict=True)
                    taken = pa.array([a + i for i in rows], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(taken), batch.column("row_key").take(taken),
                         pa.array(items, pa.int64()), pa.array(questions, pa.float64()), pa.array(answers, pa.float64())],
                        ["doc_id", "row_key", "item_id", "question_overlap", "answer_overlap"])
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD,
                   overlap: float = OVERLAP) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    Returns ``doc_id``, ``row_key``, ``item_id``, ``question_overlap`` and
    ``answer_overlap`` (shares of five-word shingles).  Case and punctuation
    do not matter.  NULL and empty texts or items match nothing; repeated
    rows repeat their hits.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    items = items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int"))
    statistics = part_statistics(items) if parts > 1 else [None]
    own = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
    schema = own.select("doc_id", "row_key", F.lit(0).cast("long").alias("item_id"),
                        F.lit(0.0).alias("question_overlap"), F.lit(0.0).alias("answer_overlap")).schema
    hits = None
    for part, every in enumerate(statistics):
        rows = items.where(F.col("part") == part).select("item_id", "text").collect()
        found = own.mapInArrow(_search(ItemIndex.build([tuple(r) for r in rows], every), threshold, overlap), schema)
        hits = found if hits is None else hits.unionByName(found)
    return hits


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns are unchanged."""
    hit = benchmark_hits(docs, benchmark).select(F.col("row_key").alias("__key")).distinct()
    return docs.withColumn("__key", row_key("doc_id", "text")).join(hit, "__key", "left_anti").drop("__key")


def decontamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``, with its document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_hits(docs, read_table(spark, folder, "benchmark")).drop("row_key")
