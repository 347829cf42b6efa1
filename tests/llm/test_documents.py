"""The corpus jobs on whole tables against plain Python versions of them."""

from __future__ import annotations

import math
import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchrules.llm.language_id import document_evidence, identify_languages, keep_identified, page_evidence
from batchrules.llm.line_dedup import LineRuns, dedup_lines
from batchrules.llm.lm_scoring import letter_model, lm_scoring_query, score_texts
from batchrules.llm.packing import packed_pieces, plan_packing
from batchrules.llm.simhash import drop_near_duplicates, near_duplicate_groups, segment_keys
from batchrules.llm.substring_dedup import HASH_BYTES, remove_repeated_passages, repeated_ranges, window_rows
from batchrules.llm.token_counts import count_tokens
from tests.llm import models


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


rows_of = rows


def test_line_dedup(docs, texts):
    kept = dedup_lines(docs)
    assert kept.columns == [c for c in docs.columns if c != "kept_text"] + ["kept_text", "n_lines", "n_dropped"]
    assert rows(kept, "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)) == models.lines(texts)


def test_long_documents_take_linear_time(spark):
    # Made-up lines; one is shared, so the text has to be put together again.
    shared = "a line that three documents share"
    rows = [(i, "\n".join([shared, *[f"{i} line {k}" for k in range(n)]])) for i, n in enumerate((100_000, 3, 3))]
    started = time.monotonic()
    kept = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(kept, "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)) == models.lines(rows)
    assert time.monotonic() - started < 60


def test_line_runs_are_compacted_and_find_unseen_lines(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, 1, 1), (batch, batch, 9)], "doc_id long, h1 long, h2 long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert rows(runs.shared(5), "h1", "h2", "documents", "last_doc") == {(1, 1, 5, 4)}
    new = spark.createDataFrame([(9, 1, 1), (9, 77, 1)], "doc_id long, h1 long, h2 long")
    assert rows(runs.unseen(new), "h1") == {(77,)}


def test_substring_dedup(docs, texts):
    for window in (35, 3):
        kept = remove_repeated_passages(docs, window)
        got = rows(kept, "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256))
        assert got == models.substrings(texts, window)


def test_frequent_words_do_not_gather_windows(spark):
    # Made-up texts: every other word is one of three, the rest are rare.
    rng = np.random.default_rng(5)
    texts = [" ".join(w for _ in range(400) for w in (f"r{rng.integers(1 << 30)}", "the of and".split()[rng.integers(3)]))
             for _ in range(40)]
    texts += [texts[0][:3000], "the of and " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sizes = window_rows(docs, anchor_windows=105).where("hashes is not null").groupBy("anchor") \
        .agg((F.sum(F.octet_length("hashes")) / HASH_BYTES).alias("windows"))
    assert sizes.agg(F.max("windows")).first()[0] <= 105

    def covered(ranges):
        return {(r.row_key, i) for r in ranges.collect() for i in range(r.low, r.high)}

    few = covered(repeated_ranges(docs, anchor_windows=105))
    assert few and few == covered(repeated_ranges(docs))
    got = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256))
    assert rows(got, *got.columns) == models.substrings(list(enumerate(texts)))


def test_simhash_groups(docs, texts):
    groups = near_duplicate_groups(docs)
    want = models.simhash(texts)
    assert rows(groups, "doc_id", "fingerprint", "component_id") == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted({g for _, _, g in want})


def test_segments_one_bit_apart_share_a_key():
    for width in (21, 22):
        words = np.random.default_rng(width).integers(0, 1 << width, 500)
        keys = [set(k) - {-1} for k in segment_keys(words, width).tolist()]
        for bit in range(width):
            others = segment_keys(words ^ (1 << bit), width).tolist()
            assert all(own & set(k) for own, k in zip(keys, others, strict=True))


def test_lm_scores(docs, texts):
    want = models.unigrams(texts)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs.withColumn("held_out", held_out)).collect()
    assert len(scored) == len(texts)
    for r in scored:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4])
        assert r.score < 0


def word_alone(training):
    """Probability of a word without history: discounted counts, and the rest by its letters; None is a text's end."""
    fold = {ord(c): " " for c in "\t\n\x0b\x0c\r"} | models.LOWER
    texts = [b" " + t.translate(fold).encode() + b"  " for t in training]
    letters = Counter(p for t in texts for p in zip(t, t[1:]))
    before = Counter(p[0] for p in letters.elements())
    ones = Counter(w for t in training for w in [*models.WORD.findall(t.translate(models.LOWER)), None])
    kinds = 256 - 26 - 5

    def probability(word):
        spelled = 1.0
        for p in zip(b" " + (word or "").encode(), (word or "").encode() + b" "):
            spelled *= 0.95 * letters[p] / before[p[0]] + 0.05 / kinds if before[p[0]] else 1 / kinds
        return (max(ones[word] - 0.75, 0) + 0.75 * len(ones) * spelled) / ones.total()
    return probability


def test_letters_share_out_everything(spark):
    letters = 10.0 ** letter_model(spark.createDataFrame([("Ab ab\tc",), (None,), ("é",)], "text string")).reshape(256, 256)
    assert letters.sum(axis=1) == pytest.approx(1)
    assert not letters[:, list(b"AZ\t\n")].any()


def test_lm_scores_follow_the_automaton(spark):
    training, asked = ["a b a c", "a b", "b b c"], ["a b", "c zz a", "", "zz"]
    texts = [["begin", *t.split(), None] for t in training]
    alone = word_alone(training)
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    states = Counter(w for t in texts for w in t[:-1])

    def probability(before, word):
        return 0.1 * pairs[before, word] / states[before] + 0.9 * alone(word) if states[before] else alone(word)

    rows_ = [(i, t, i >= 3) for i, t in enumerate(training + asked)]
    for r in score_texts(spark.createDataFrame(rows_, "doc_id long, text string, held_out boolean")).collect():
        words = ["begin", *rows_[r.doc_id][1].split(), None]
        assert r.score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(words, words[1:])))


def test_corpus_scores_use_two_words_of_history(spark, scratch_dir):
    # Made-up texts; those whose id falls into the held-out part are only scored.
    texts = ["a b c a b d", "b c a", "a b c", "c a b zz", "", "a b", "a b c d " * 400] * 4
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    training = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    learned = [["begin", "begin", *t.split(), None] for t in training]
    assert len(learned) < len(texts)
    alone = word_alone(training)
    grams = Counter(tuple(t[k - n:k + 1]) for t in learned for k in range(2, len(t)) for n in (1, 2))
    states = Counter(tuple(t[k - n:k]) for t in learned for k in range(2, len(t)) for n in (1, 2))

    def probability(history, word):
        if not history:
            return alone(word)
        shorter = probability(history[1:], word)
        return 0.3 * grams[*history, word] / states[history] + 0.7 * shorter if states[history] else shorter

    scored = lm_scoring_query(spark, scratch_dir).collect()
    assert len(scored) == len(texts)
    for r in scored:
        words = ["begin", "begin", *texts[r.doc_id].split(), None]
        assert r.score == pytest.approx(sum(math.log10(probability(tuple(words[k - 2:k]), words[k])) for k in range(2, len(words))))


def test_random_letters_score_below_real_texts(spark, sf001):
    rng = np.random.default_rng(6)
    junk = [(-i - 1, " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 9))) for _ in range(50)), True)
            for i in range(20)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 7 == 2).alias("held_out"))
    scored = score_texts(docs.unionByName(spark.createDataFrame(junk, docs.schema)), 3, (0.3, 0.3)) \
        .where("held_out and n_tokens >= 20").collect()
    real = [r.score / r.n_tokens for r in scored if r.doc_id >= 0]
    assert max(r.score / r.n_tokens for r in scored if r.doc_id < 0) < np.median(real)


def test_token_counts_use_the_cache(docs, texts, tokenizers_dir, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for _, t in texts], add_special_tokens=False)
    want = {(i, len(e)) for (i, _), e in zip(texts, encoded, strict=True)}
    for _ in range(2):
        assert rows(count_tokens(docs, path, f"{scratch_dir}/cache"), "doc_id", "n_tokens") == want
    stored = docs.sparkSession.read.parquet(f"{scratch_dir}/cache")
    assert stored.count() == len({t or "" for _, t in texts})


def test_packing(docs, texts, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    want = set()
    for (i, _), e in zip(texts, Tokenizer.from_file(path).encode_batch([t or "" for _, t in texts], add_special_tokens=False),
                         strict=True):
        ids = np.array([*e.ids, 1], "<u4")
        want |= {(i, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes())) for k in range(0, len(ids), 4096)}
    packed = packed_pieces(docs, path).toPandas()
    assert set(packed.iloc[:, :5].itertuples(index=False, name=None)) == want
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 4096


def test_packing_plan_uses_every_piece_once_and_fills_gaps():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 50):
        for _ in range(20):
            counts = np.r_[0, rng.integers(0, 6, size)]
            used = np.zeros(size + 1, int)
            for content, times in plan_packing(counts):
                assert sum(n * c for n, c in content) <= size
                for n, c in content:
                    used[n] += c * times
            assert (used == counts).all()
    plan = plan_packing(np.bincount([6, 4, 5, 3, 2, 7, 1, 1, 1], minlength=11))
    assert sum(times for _, times in plan) == 3


def test_language_id(spark):
    english = "the house of the king and the garden with the trees that they have"
    french = "la maison du roi est dans le jardin avec les arbres que nous avons"
    rows_ = [(i, (english, french)[i % 2], ("en", "fr")[i % 2], f"{('a', 'b')[i % 2]}.example.com", 1) for i in range(40)]
    # Wrongly declared, undeclared, and nothing to go by.
    rows_ += [(40, english * 3, "fr", "a.example.com", 1), (41, french, None, None, 1), (42, "12 %% 34", "en", None, 1), (43, None, None, None, 1)]
    found = {r.doc_id: r for r in identify_languages(document_evidence(
        spark.createDataFrame(rows_, "doc_id long, text string, lang string, source string, host int"))).collect()}
    assert [found[i].language for i in (0, 1, 40, 41)] == ["en", "fr", "en", "fr"]
    assert all(found[i].accepted for i in range(42)) and not found[42].accepted and not found[43].accepted


def test_languages_of_texts_that_hide_or_falsify_them(spark, sf001):
    """Most hidden and falsified declarations are put right from the text and the host."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and length(text) >= 100")
    languages = sorted(r[0] for r in docs.select("lang").distinct().collect())
    wrong = F.get(F.array(*[F.lit(x) for x in languages]), (F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang"))
                                                          % len(languages)).cast("int"))
    draw = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    altered = docs.withColumn("declared", F.when(draw == 0, None).when(draw == 1, wrong).when(draw == 2, "x-unknown")
                              .otherwise(F.col("lang"))).withColumn("draw", draw)
    found = identify_languages(document_evidence(altered.select("doc_id", "text", F.col("declared").alias("lang"), "source")))
    assert found.where("language = 'x-unknown'").isEmpty()
    right = found.join(altered.select("doc_id", "lang", "draw"), "doc_id").groupBy("draw") \
        .agg(F.avg((F.col("language") == F.col("lang")).cast("int")).alias("share")).collect()
    assert all(r.share >= 0.9 for r in right), right


def test_page_evidence(spark):
    pages = spark.createDataFrame([(1, "https://x.example.de/", '<html lang="DE-at"><script>var a</script><p>Wort</p>'),
                                   (2, "http://example.com/fr/a", "<p>mot</p>"), (3, None, None)],
                                  "page_id long, url string, html string")
    assert rows(page_evidence(pages), "doc_id", F.trim("text"), "declared", "address", "host") == {
        (1, "Wort", "de", "de", "x.example.de"), (2, "mot", None, "fr", "example.com"), (3, None, None, None, "")}


@pytest.fixture(params=["lines", "passages", "groups", "scores", "languages", "counts", "packing"])
def job(request, tokenizers_dir, scratch_dir):
    return {
        "lines": dedup_lines, "passages": remove_repeated_passages, "groups": near_duplicate_groups,
        "scores": lambda d: score_texts(d.withColumn("held_out", F.lit(None).cast("boolean"))),
        "languages": lambda d: identify_languages(document_evidence(d)),
        "counts": lambda d: count_tokens(d, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), f"{scratch_dir}/cache"),
        "packing": lambda d: packed_pieces(d, os.path.join(tokenizers_dir, "word_bpe_49k.json")),
    }[request.param]


INTERNAL = ("row_key", "__key", "keys", "a", "b", "n", "h1", "h2", "line", "line_no", "batch", "last_doc", "dropped_lines", "ranges", "low",
            "high", "anchor", "start", "hashes", "task", "best", "block", "bits", "mask", "node", "component", "fingerprint",
            "portion", "shard", "domain", "evidence", "habit", "digest", "piece", "length", "offset", "host", "band")


@pytest.mark.parametrize("table_job", [dedup_lines, remove_repeated_passages, drop_near_duplicates, keep_identified])
def test_extra_columns_may_have_any_name(spark, table_job):
    extra = [c for c in INTERNAL if not c.startswith("__")]
    docs = spark.createDataFrame([(i, "the house of the king and the garden with the trees " * 5, "en", "x.example.com") for i in range(4)],
                                 "doc_id long, text string, lang string, source string").withColumns({c: F.lit("kept") for c in extra})
    got = table_job(docs)
    assert set(docs.columns) <= set(got.columns)
    assert got.select(*extra).distinct().count() == 1


def test_empty_table(job, empty):
    assert job(empty).count() == 0


def test_null_and_repeated_rows_each_get_a_result(job, odd_rows):
    assert job(odd_rows).count() == odd_rows.count()
