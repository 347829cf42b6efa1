"""URL rules, benchmark items, vectors, links and the pipeline."""

from __future__ import annotations

import numpy as np
import pytest

from batchrules.llm import decontamination
from batchrules.llm.decontamination import ItemIndex, benchmark_hits, drop_contaminated
from batchrules.llm.embedding_dedup import near_duplicate_vectors
from batchrules.operators.graph import connected_components
from batchrules.llm.url_filter import RULES, filter_urls, rule_table
from tests.llm import models


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://example.com/e", "http://x.net/es/2", "http://net/fr/",
            "http://x.net/ES/2", "notcom", "http://notexample.com/en/", "http://com", "ftp://a://b/c", "", None, "http://a.org/#/en/", "http://ü.com/"]
    pages = list(enumerate(urls)) + [(0, urls[0])]
    df = spark.createDataFrame([(i, u, "h", 1, 2, 3) for i, u in pages],
                               "page_id long, url string, host string, block int, best int, listed int")
    got = filter_urls(df, rule_table(spark))
    assert got.count() == len(pages)
    assert {tuple(r) for r in got.select("page_id", "host", "path", "rule", "verdict").collect()} == models.urls(pages, RULES)
    assert filter_urls(df.limit(0), rule_table(spark)).count() == 0


ITEMS = [(1, "Where does the quiet river bend towards the old mill? Behind the seventh hill of the valley."),
         (2, "A single sentence item with enough distinct words to be found"), (3, None), (4, "")]


def test_benchmark_items_are_found_whole(spark):
    filler = "common words of the valley and the river " * 40
    rows = [(1, filler + ITEMS[0][1] + " " + filler), (2, ITEMS[1][1].upper().replace(" ", "  ")), (3, ITEMS[0][1][:50] + filler),
            (4, filler), (5, None), (6, ""), (7, ITEMS[0][1] + " " + ITEMS[1][1]), (7, ITEMS[1][1]), (None, ITEMS[1][1])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    hits = {(r.doc_id, r.item_id) for r in benchmark_hits(docs, items).collect()}
    assert hits == {(1, 1), (2, 2), (7, 1), (7, 2), (None, 2)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert benchmark_hits(docs.limit(0), items).count() == benchmark_hits(docs, items.limit(0)).count() == 0


def test_a_benchmark_in_parts_gives_the_same_hits(spark, monkeypatch):
    """Against an exhaustive search, with items that share words and passages near the threshold."""
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(80)]
    items = [(i, " ".join(rng.choice(words, 12)) + ". " + " ".join(rng.choice(words, 6))) for i in range(40)]
    texts = []
    for i, text in items:
        own = text.split()
        for k in rng.choice(len(own), rng.integers(0, 5), replace=False):
            own[k] = rng.choice(words)
        texts.append((i, " ".join([*rng.choice(words, 20), *own, *rng.choice(words, 30)])))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    whole = {tuple(r) for r in benchmark_hits(docs, table).drop("row_key").collect()}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 7)
    assert {tuple(r) for r in benchmark_hits(docs, table).drop("row_key").collect()} == whole

    def shares(item, text):
        own, out = decontamination._words(text), []
        for part in decontamination.question_and_answer(item):
            n = min(5, len(part))
            wanted = {tuple(part[k:k + n]) for k in range(len(part) - n + 1)}
            out.append(len(wanted & {tuple(own[k:k + n]) for k in range(len(own) - n + 1)}) / len(wanted))
        return out

    want = {(d, i, *s) for d, text in texts for i, item in items if min(s := shares(item, text)) >= 0.8}
    assert whole == want and whole


def test_retrieval_finds_what_exhaustive_scoring_finds():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(50)]
    index = ItemIndex.build(items)
    for _ in range(20):
        terms = np.unique(rng.integers(0, len(index.terms), 25))
        score = np.zeros(len(items))
        for t in terms:
            own = slice(index.first[t], index.first[t + 1])
            score[index.item_of[own]] += index.impact[own]
        found, item = index.retrieve(np.zeros(len(terms), int), terms, 0.6)
        assert set(item.tolist()) == set(np.flatnonzero(score >= 0.6).tolist())


@pytest.mark.parametrize("size", [1, 3, 24])
def test_vectors(spark, size):
    rng = np.random.default_rng(size)
    base = rng.normal(size=(40, size))
    vectors = [*base, *(base[:20] + rng.normal(size=(20, size)) * 0.3), *(base[0] + rng.normal(size=(60, size)) * 0.05), *base[:5]]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = models.components(range(len(vectors)), zip(*np.nonzero(linked), strict=True))
    want = {(i, int(linked[i].sum()), group[i], group[i] == i) for i in range(len(vectors))}
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] * size, [None] * size]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in near_duplicate_vectors(df).collect()}
    assert got == want | {(1000 + i, 0, 1000 + i, True) for i in range(len(odd))}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (200, 201), (201, 200), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 140)} | {(200, 200), (201, 200)}


def test_pipeline(spark, docs, scratch_dir):
    import corpus_pipeline

    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs.select(*columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    current = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, scratch_dir)
        assert current.columns == columns
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in current.select("doc_id").collect()}
