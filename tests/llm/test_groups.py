"""Fingerprints, clusters and spelling variants against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchrules.llm import fingerprints
from batchrules.llm.centroid_clustering import cluster_vectors
from batchrules.llm.fingerprints import fingerprint_texts, likeness, near_duplicates, same_text
from batchrules.llm.spelling_variants import near_words, spelling_forms
from tests.llm import models


def shingles(text, n=5):
    words = models.WORD.findall(text or "")
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))}


def similarity(a, b):
    return len(a & b) / len(a | b)


def printed(docs):
    return fingerprint_texts(docs.select("doc_id", same_text("text").alias("digest"), "text"), {"text": "fingerprint"})


def test_likeness_estimates_the_common_shingles(spark, docs, texts):
    rng = random.Random(2)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    rows = [(" ".join(base), " ".join(base[:n] + [f"x{i}" for i in range(400 - n)])) for n in (0, 100, 200, 300, 400)]
    rows += [("", None), ("one", "one"), ("one", "two"), (None, "one")]
    prints = fingerprint_texts(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, a string, b string"),
                               {"a": "x", "b": "y"})
    assert prints.columns == ["id", "x", "y"]
    printed_rows = prints.collect()
    got = dict(zip([r.id for r in printed_rows], likeness([r.x for r in printed_rows], [r.y for r in printed_rows]), strict=True))
    for i, (a, b) in enumerate(rows):
        want = similarity(shingles(a), shingles(b))
        assert got[i] == pytest.approx(want, abs=0 if want == 1 else 0.02 if want == 0 else 0.15)
    equal = printed(docs).groupBy("digest").agg(F.count_distinct("fingerprint").alias("n"))
    assert equal.agg(F.max("n")).first()[0] == 1 and equal.count() == len({t or "" for _, t in texts})


@pytest.mark.parametrize("part_chars", [fingerprints.PART_CHARS, 3000])
def test_near_duplicates(spark, texts, monkeypatch, part_chars):
    monkeypatch.setattr(fingerprints, "PART_CHARS", part_chars)
    rng = random.Random(4)
    # Made-up texts with more and more words replaced, so that some link only through others.
    words = [f"w{i}" for i in range(200)]
    rows = list(texts)
    for i in range(30):
        words[rng.randrange(200)] = f"new{i}"
        rows.append((1000 + i, " ".join(words)))
    sets = {i: shingles(t) for i, t in rows}
    links = [(i, j) for i in sets for j in sets if i < j and similarity(sets[i], sets[j]) >= 0.8]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert dict(near_duplicates(docs, printed(docs)).collect()) == models.components(sets, links)


def clusters(rows, k, rounds, seed=2):
    """Plain Python version of the clustering: (vec_id, cluster, distance) and centroids."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in whole]
        centroids = [[sum(x) // own.count(n) for x in zip(*[v for (_, v), o in zip(whole, own, strict=True) if o == n], strict=True)]
                     if n in own else c for n, c in enumerate(centroids)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in whole], centroids


@pytest.mark.parametrize("k", [4, 500])
def test_clusters(spark, k):
    rng = np.random.default_rng(k)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(120, 6)) + rng.integers(0, 3, (120, 1)))]
    rows += rows[:3] + [(7, [0.5] * 6), (500, rows[0][1])]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e9] * 6]
    df = spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>") \
        .withColumn("cluster", F.lit("x")).repartition(3)
    got = cluster_vectors(df, clusters=k, rounds=3, size=6).collect()
    want, centroids = clusters(rows, k, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(want)
    inertia = Counter()
    for _, c, d in want:
        inertia[c] += d
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == models.sha(",".join(map(str, centroids[r.cluster])))
    assert cluster_vectors(df.limit(0), size=6).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spellings(counts, ratio=10):
    """Plain Python version of the spelling job: (word, form, root, n, n_near, form_n)."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def made_up_words():
    """Invented words, many of them one or two edits apart, with very different frequencies."""
    rng = random.Random(9)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randrange(7, 11)))
        for n in (2000, 150, 9, 2):
            counts.setdefault(word, n + rng.randrange(3))
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "bc", "é"]) + word[i + 1:]
    return {w: n for w, n in counts.items() if len(w) >= 7}


@pytest.mark.parametrize("cell_words", [100_000, 12])
def test_near_words_meet_in_any_number_of_cells(spark, cell_words):
    counts = made_up_words()
    want = {(w, n) for w, _, _, _, n, _ in spellings(counts) if n}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), cell_words)
    assert {(r.word, r.n_near) for r in got.collect()} == want


def test_spelling_forms(spark, odd_rows):
    counts = made_up_words()
    texts = [f"{w.upper().replace('É', 'é')}, 1" * (n // 2) + f"{w}\n" * (n - n // 2) for w, n in counts.items()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, "", "short onceonly"])],
                                 "word long, text string, form string").repartition(3)
    got = spelling_forms(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == spellings(counts)
    assert any(form != root for _, form, root, *_ in spellings(counts) if form)
    assert spelling_forms(docs.limit(0)).count() == 0
    assert spelling_forms(odd_rows).count() == 0


def test_odd_documents_get_fingerprints(odd_rows, empty):
    prints = printed(odd_rows)
    assert prints.count() == near_duplicates(odd_rows, prints).count() == odd_rows.count()
    assert near_duplicates(empty, printed(empty)).count() == 0
