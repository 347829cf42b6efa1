"""Log-probabilities of texts under a smoothed n-gram model of the corpus.

The model is a weighted backoff automaton.  Its states are the histories seen in
training; the arc of a word from a history carries the word's smoothed
probability, and where a history has no arc for a word, a failure arc leads to
the next shorter history at a fixed price.  Words unseen in training share what
is taken off the counts of the others, dealt out by a model of their letters, so
the probabilities of all possible words add up to one.  A text is scored in one
pass from left to right that carries the state and adds up the arcs taken.

No machine holds the whole automaton.  Documents are gathered into portions of
about ``PORTION_TOKENS`` tokens, and every portion asks for just the n-grams it
contains: one shuffle adds up the counts of equal n-grams from all portions, and
a second one returns them.  Both send each distinct n-gram of a portion once,
however often it occurs there.  From the answers each portion builds the part of
the automaton that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table, stored
from batchrules.llm.names import WordNames, from_planes, mix, to_planes

ORDER = 2
# Share of a history's own counts in a probability; the rest comes from the
# shorter history.
OWN_SHARE = 0.1
# The corpus model, with the own shares of one-word and of two-word histories.
# Of shares in steps of 0.1 these score texts kept from training near the best,
# with and without texts that have a near copy in training.
CORPUS_ORDER = 3
CORPUS_SHARES = (0.3, 0.3)
# Taken off each word's count and shared out among all words by their letters.
DISCOUNT = 0.75
PORTION_TOKENS = 700_000
SHARD_NGRAMS = 1_000_000

# N-grams are named by hashes just long enough that about one in this power of
# two is taken for another one.
SPARE_BITS = 20
# Texts are cut into stretches of this many tokens that are read side by side.
STRETCH = 128

END, START = np.uint64(1), np.uint64(2)

# Share of letters that the letter model leaves open.
ANY_LETTER = 0.05
_SPACE = 32
# Letters as the model sees them: A-Z in lower case, all white space as a blank.
_FOLD = bytes(_SPACE if b in b"\t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_USED = np.array([_FOLD[b] == b for b in range(256)])


def _count_letters(batches):
    """How often each letter follows another one in the texts of a task."""
    total = np.zeros(65536, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            data = np.frombuffer(b" " + (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_FOLD) + b"  ", np.uint8)
            total += np.bincount(data[:-1].astype(np.int32) * 256 + data[1:], minlength=65536)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["pair", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log10 probabilities of each letter after another one, flattened; a blank ends a word.

    A text's end counts as an empty word.  There are at most 65,536 pairs.
    """
    rows = texts.select("text").mapInArrow(_count_letters, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(65536)
    counts[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    counts = counts.reshape(256, 256)
    seen = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Some of each letter's followers are any letter at all; all of them if it was never seen.
    any_letter = np.where(counts.any(axis=1, keepdims=True), ANY_LETTER, 1.0)
    with np.errstate(divide="ignore"):
        return np.log10((1 - any_letter) * seen + any_letter * _USED / _USED.sum()).ravel()


def _spelling(words: list[bytes], letters: np.ndarray) -> np.ndarray:
    """Log10 probability of each word's letters."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int32)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    return np.add.reduceat(letters[data[:-1] * 256 + data[1:]], np.cumsum(sizes) - sizes)


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers in few bytes, led by their size."""
    planes = to_planes(values)
    return len(planes).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restore(data: bytes, kind: type) -> np.ndarray:
    """The numbers of ``_squeeze``."""
    size = int.from_bytes(data[:4], "little")
    return from_planes(pa.decompress(data[4:], size, codec="zstd", asbytes=True), kind)


def _portions(letters: np.ndarray):
    """Tokens of about ``PORTION_TOKENS`` at a time, numbered by the portion's own vocabulary."""
    return lambda batches: _gather(batches, letters)


def _gather(batches, letters: np.ndarray):
    name = WordNames()
    number = TaskContext.get().partitionId() << 32

    def portion(docs, words, sizes):
        nonlocal number
        # Words are numbered as they come, END as 0.
        number_of = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
        sizes = np.array(sizes, np.int32)
        tokens = np.insert(np.fromiter(map(number_of.__getitem__, words), np.int32, len(words)), np.cumsum(sizes), 0)
        distinct = list(number_of)
        vocabulary = np.r_[END, name(distinct)]
        spelling = np.r_[letters[_SPACE * 256 + _SPACE], _spelling(distinct, letters) if distinct else []].astype(np.float32)
        # Frequent words get small numbers, which take less room.
        often = np.argsort(-np.bincount(tokens), kind="stable")
        vocabulary, spelling, tokens = vocabulary[often], spelling[often], np.argsort(often)[tokens]
        table = pa.concat_tables(docs)
        learned = (sizes + 1)[~table.column("held_out").to_numpy()]
        number += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([number - 1], pa.int64()), pa.array([len(tokens)], pa.int64()),
             pa.array([len(learned)], pa.int64()), pa.array([learned.sum()], pa.int64()),
             *[pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), table.column(c).combine_chunks())
               for c in ("doc_id", "held_out")],
             *[pa.array([a.tobytes()], pa.binary()) for a in (sizes + 1, vocabulary)],
             *[pa.array([_squeeze(a)], pa.binary()) for a in (spelling, tokens.astype(np.int32))]],
            ["portion", "all_tokens", "train_texts", "train_tokens", "doc_ids", "held_out", "sizes", "vocabulary", "spelling",
             "tokens"])

    docs, words, sizes = [], [], []
    for batch in batches:
        table = pa.Table.from_batches([batch.select(["doc_id", "held_out"])])
        begin = 0
        for i, text in enumerate(batch.column("text"), 1):
            own = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            words += own
            sizes.append(len(own))
            if len(words) + len(sizes) >= PORTION_TOKENS:
                yield portion([*docs, table.slice(begin, i - begin)], words, sizes)
                docs, words, sizes, begin = [], [], [], i
        docs.append(table.slice(begin))
    if sizes:
        yield portion(docs, words, sizes)


class _Portion:
    """A stored portion: the n-grams ending at each of its tokens."""

    def __init__(self, row: dict, spare: int):
        # Bits left out of the n-grams' names.
        self.mask = np.uint64((1 << 64) - (1 << spare))
        self.sizes = np.frombuffer(row["sizes"], np.int32).astype(np.int64)
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        tokens = _restore(row["tokens"], np.int32)
        self.names, self.spelling = vocabulary[tokens], _restore(row["spelling"], np.float32)[tokens]
        self.begins = np.cumsum(self.sizes) - self.sizes
        held_out = np.array([bool(h) for h in row["held_out"]])
        self.train = ~np.repeat(held_out, self.sizes)
        self.place = np.arange(len(self.names)) - np.repeat(self.begins, self.sizes)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams in order, a place where each ends, and the number of each token's.

        Texts begin with START.
        """
        keys = np.zeros(len(self.names), np.uint64)
        for back in range(order - 1, -1, -1):
            word = np.full(len(keys), START)
            word[back:] = self.names[:len(keys) - back]
            word[self.place < back] = START
            keys = mix(keys * np.uint64(3) + word)
        keys &= self.mask
        order = np.argsort(keys)
        keys = keys[order]
        head = np.r_[True, keys[1:] != keys[:-1]]
        number = np.empty(len(keys), np.int64)
        number[order] = np.cumsum(head) - 1
        return keys[head], order[head], number


def _bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard of sorted keys begins and ends."""
    shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return np.searchsorted(shard, np.arange(shards + 1))


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which are small."""
    return _squeeze(np.diff(keys, prepend=np.uint64(0)))


def _unpack(data: bytes) -> np.ndarray:
    return np.add.accumulate(_restore(data, np.uint64))


def _ask(order: int, shards: int, spare: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                portion = _Portion(row, spare)
                for n in range(1, order + 1):
                    keys, _, number = portion.ngrams(n)
                    counts = np.bincount(number[portion.train], minlength=len(keys)).astype(np.uint32)
                    edge = _bounds(keys, shards)
                    full = np.flatnonzero(np.diff(edge))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(full), row["portion"])), pa.array(np.full(len(full), n, np.int32)),
                         pa.array(full.astype(np.int32)),
                         pa.array([_pack(keys[edge[s]:edge[s + 1]]) for s in full], pa.binary()),
                         pa.array([_squeeze(counts[edge[s]:edge[s + 1]]) for s in full], pa.binary())],
                        ["portion", "n", "shard", "keys", "counts"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of one shard's n-grams, returned to every portion that asked."""
    keys = [_unpack(k) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([_restore(c, np.uint32) for c in table.column("counts").to_pylist()])
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(number, weights=counts, minlength=len(distinct)).astype(np.int64)
    edge = np.cumsum([0, *map(len, keys)])
    answers = total[number]
    types = np.zeros(len(keys), np.int64)
    types[0] = np.count_nonzero(total)
    return pa.table({
        "portion": table.column("portion"), "n": table.column("n"), "shard": table.column("shard"),
        "totals": pa.array([_squeeze(answers[a:b]) for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary()),
        "types": pa.array(types)})


class Automaton:
    """The part of the backoff automaton that a portion's texts can reach.

    State 0 is the empty history, states 1 to ``order - 1`` are a text's begin,
    and every n-gram shorter than ``order`` follows as the history it is.
    """

    def __init__(self, portion: _Portion, counts: list[np.ndarray], shares: Sequence[float], tokens: int, types: int, texts: int):
        order = len(counts)
        grams = [portion.ngrams(n) for n in range(1, order + 1)]
        base = np.cumsum([order, *[len(c) for c in counts]])
        # Failure arcs: the next shorter history and the price of going there.
        self.shorter, self.price = np.zeros(base[order - 1], np.int64), np.zeros(base[order - 1])
        self.shorter[1:order] = np.arange(order - 1)
        self.price[1:order] = np.log10(1 - np.array(shares))
        # Without any training text the letters alone decide.
        _, first, self.words = grams[0]
        spelling = 10.0 ** portion.spelling[first].astype(np.float64)
        count = counts[0]
        alone = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * types * spelling) / tokens if tokens else spelling
        self.root_weight = np.log10(np.maximum(alone, 1e-300))
        self.root_target = np.where(count > 0, order + np.arange(len(count)), 0) if order > 1 else np.zeros(len(count), np.int64)
        keys, weights, targets = [], [], []
        weight = self.root_weight
        for n in range(2, order + 1):
            _, shorter_first, shorter = grams[n - 2]
            state = base[n - 2] + np.arange(len(shorter_first))
            if n > 2:
                self.shorter[state] = base[n - 3] + grams[n - 3][2][shorter_first]
            self.price[state] = np.log10(1 - shares[n - 2])
            count, first = counts[n - 1], grams[n - 1][1]
            begins = portion.place[first] == 0
            before = shorter[first - 1]
            seen = np.where(begins, texts, counts[n - 2][before])
            share = shares[n - 2]
            weight = np.log10(share * count / np.maximum(seen, 1) + (1 - share) * 10.0 ** weight[shorter[first]])
            known = np.flatnonzero(count > 0)
            keys.append((np.where(begins, n - 1, base[n - 2] + before) * len(self.words) + self.words[first])[known])
            weights.append(weight[known])
            # The longest history that ends with the word.
            targets.append((base[n - 1] + np.arange(len(count)) if n < order else base[n - 2] + shorter[first])[known])
        self.keys, self.weights, self.targets = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, weights, targets))
        by_key = np.argsort(self.keys)
        self.keys, self.weights, self.targets = self.keys[by_key], self.weights[by_key], self.targets[by_key]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after reading a word in each of some states, and the weights of the ways there."""
        target, weight = np.zeros(len(state), np.int64), np.zeros(len(state))
        todo = np.arange(len(state))
        while len(todo):
            here = state[todo]
            end = todo[here == 0]
            target[end] = self.root_target[word[end]]
            weight[end] += self.root_weight[word[end]]
            todo, here = todo[here > 0], here[here > 0]
            if not len(todo):
                break
            key = here * len(self.words) + word[todo]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key if len(self.keys) else np.zeros(len(key), bool)
            target[todo[found]] = self.targets[arc[found]]
            weight[todo[found]] += self.weights[arc[found]]
            todo, here = todo[~found], here[~found]
            weight[todo] += self.price[here]
            state = state.copy()
            state[todo] = self.shorter[here]
        return target, weight

    def read(self, portion: _Portion, order: int) -> np.ndarray:
        """The weight of every token, reading all texts from left to right.

        A long text is read in stretches; each begins with the few words before it,
        which lead to the state in which the stretch before it ended.
        """
        weights = np.zeros(len(portion.names))
        start = np.flatnonzero(portion.place % STRETCH == 0)
        size = np.diff(np.r_[start, len(weights)])
        # Longest first, so that those still being read stay together.
        start, size = start[np.argsort(-size, kind="stable")], np.sort(size)[::-1]
        state = np.where(portion.place[start] == 0, order - 1, 0)
        for back in range(order - 1, 0, -1):
            inner = np.flatnonzero(portion.place[start] > 0)
            state[inner], _ = self.step(state[inner], self.words[start[inner] - back])
        for i in range(size.max(initial=0)):
            active = np.searchsorted(-size, -i, side="left")
            at = start[:active] + i
            state = state[:active]
            state, weights[at] = self.step(state, self.words[at])
        return weights


def _score(shares: Sequence[float], tokens: int, types: int, texts: int, spare: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        portion = _Portion(row, spare)
        answers: dict[int, list] = {}
        for answer in sorted(right.to_pylist(), key=lambda a: (a["n"], a["shard"])):
            answers.setdefault(answer["n"], []).append(
                _restore(answer["totals"], np.int64).astype(np.float64))
        counts = [np.concatenate(answers[n]) for n in range(1, len(shares) + 2)]
        automaton = Automaton(portion, counts, shares, tokens, types, texts)
        count = counts[0][automaton.words]

        def add(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, portion.begins))

        return pa.table({
            "doc_id": left.column("doc_ids").combine_chunks().flatten(),
            "held_out": left.column("held_out").combine_chunks().flatten(),
            "n_tokens": pa.array(portion.sizes), "n_known": add((count > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(portion.sizes), tokens)),
            "base_score": add(np.log10((count + 1) / (tokens + types + 1))),
            "score": add(automaton.read(portion, len(counts)))})
    return run


def score_texts(docs: DataFrame, order: int = ORDER, own_share: float | Sequence[float] = OWN_SHARE) -> DataFrame:
    """Scores of every text under a model of the texts that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  A text's tokens are
    its words with A-Z in lower case, then one end.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``
    (the model's log10 probability of the text).  ``own_share`` is one share for
    all histories, or one for each length from one word to ``order - 1``.

    NULL and empty texts are the end alone; a NULL ``held_out`` counts as
    false.  Repeated rows each count and each get a result.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    shares = np.broadcast_to(own_share, order - 1).tolist()
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    letters = letter_model(rows.where("not held_out"))
    portions = stored(
        rows.mapInArrow(_portions(letters), f"portion long, all_tokens long, train_texts long, train_tokens long, doc_ids array<{doc_type}>, "
                               "held_out array<boolean>, sizes binary, vocabulary binary, spelling binary, tokens binary"),
        "lm-portions")
    texts, tokens, size = portions.agg(
        F.sum("train_texts"), F.sum("train_tokens"), F.sum("all_tokens")).first()
    shards = max(1, (size or 0) // SHARD_NGRAMS)
    spare = max(0, 64 - SPARE_BITS - (size or 0).bit_length())
    answers = stored(
        portions.mapInArrow(_ask(order, shards, spare), "portion long, n int, shard int, keys binary, counts binary")
        .groupBy("n", "shard").applyInArrow(
            _add_up, "portion long, n int, shard int, totals binary, types long"), "lm-counts")
    types = answers.where("n = 1").agg(F.sum("types")).first()[0] or 0
    return portions.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(
        _score(shares, tokens or 0, types, texts or 0, spare),
        f"doc_id {doc_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")


def lm_scoring_query(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them, chosen by a hash of the id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (part == 2).alias("held_out"))
    return score_texts(docs, CORPUS_ORDER, CORPUS_SHARES)
