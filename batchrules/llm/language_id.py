"""Language of documents, by fusing all evidence about it with Bayes' rule.

Four kinds of evidence are multiplied: how likely the text is under each
language's byte-pair model, the language its markup declares, the one its
address suggests, and what its host usually publishes.  A host's habits are
counted by grouped aggregation and smoothed towards its domain's, and those
towards the whole corpus's, so a host with few pages relies on its domain.

The text models are counted from all texts with a declared language; wrong
declarations are rare enough to average out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table, row_key, stored
from batchrules.llm.url_filter import url_host, url_path

OTHER = "other"
# A declaration or an address names the true language this often.
DECLARED_TRUST, ADDRESS_TRUST = 0.9, 0.8
# Neighbouring byte pairs are far from independent: a text counts as at most
# this many independent ones.
MAX_PAIRS = 40
# The parent's habits weigh as much as this many pages of a host.
PRIOR_PAGES = 20
ACCEPT = 0.5

# Two-letter language codes (ISO 639-1).  Anything else that is declared says nothing.
LANGUAGE_CODES = (
    "aa ab ae af ak am an ar as av ay az ba be bg bh bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz "
    "ee el en eo es et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik "
    "io is it iu ja jv ka kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml "
    "mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd "
    "se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi "
    "vo wa wo xh yi yo za zh zu").split()

_LETTER = re.compile(r"[^\W\d_]")


def _pairs(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.int32)
    return data[:-1] * 256 + data[1:]


def _count_pairs(batches):
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column("declared").to_pylist(), batch.column("text"), strict=True):
            own = counts.setdefault(language, np.zeros(65536, np.int64))
            own += np.bincount(_pairs(text.as_py()), minlength=65536)
    for language, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(own[used])],
            ["language", "pair", "n"])


def pair_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages declared in ``docs`` and log-probabilities of the second byte of each pair.

    Counted over all texts; a language has at most 65,536 pairs.  The last
    column is a model of anything else, where all bytes are equally likely.
    """
    rows = docs.where("declared is not null").select("declared", "text") \
        .mapInArrow(_count_pairs, "language string, pair int, n long") \
        .groupBy("language", "pair").agg(F.sum("n").alias("n")).toArrow()
    names, number = np.unique(np.array(rows.column("language").to_pylist(), dtype=object).astype(str),
                              return_inverse=True)
    counts = np.zeros((65536, len(names)))
    counts[rows.column("pair").to_numpy(), number] = rows.column("n").to_numpy()
    first = counts.reshape(256, 256, -1).sum(axis=1, keepdims=True)
    models = np.log((counts.reshape(256, 256, -1) + 0.1) / (first + 25.6)).reshape(65536, -1)
    return [*names.tolist(), OTHER], np.c_[models, np.full(65536, -np.log(64.0))].astype(np.float32)


def _text_evidence(models: np.ndarray, columns: list[str]):
    def run(batches):
        for batch in batches:
            evidence = np.zeros((batch.num_rows, models.shape[1]))
            letters = np.zeros(batch.num_rows, bool)
            for i, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                letters[i] = _LETTER.search(text) is not None
                pairs = _pairs(text)
                if len(pairs):
                    total = sum(models[pairs[a:a + 65536]].sum(axis=0, dtype=np.float64)
                                for a in range(0, len(pairs), 65536))
                    evidence[i] = total * min(1.0, MAX_PAIRS / len(pairs))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * models.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], pa.array(letters),
                 pa.ListArray.from_arrays(offsets, pa.array(evidence.ravel()))],
                [*columns, "has_letters", "evidence"])
    return run


def _named(column: str, languages: list[str], trust: float) -> Column:
    """Log-likelihood of a named language under each true one; nothing if it is unknown."""
    wrong = (1 - trust) / max(1, len(languages) - 1)
    each = F.array(*[F.when(F.col(column) == name, float(np.log(trust))).otherwise(float(np.log(wrong)))
                     for name in languages])
    return F.when(F.col(column).isin(languages), each).otherwise(F.array_repeat(F.lit(0.0), len(languages)))


def _sum(*arrays: Column) -> Column:
    total = arrays[0]
    for other in arrays[1:]:
        total = F.zip_with(total, other, lambda a, b: a + b)
    return total


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``language``, ``probability`` and ``accepted`` of every row.

    ``docs`` has ``doc_id``, ``text``, ``declared`` (markup's language code),
    ``address`` (the language an address suggests) and ``host``; all may be
    NULL, which is no evidence.  A text is accepted if it has letters and one
    language is likelier than not.  Equal probabilities go to the first name
    in order.  NULL and empty texts are not accepted; repeated rows each get
    the same result.
    """
    known = F.when(F.lower("declared").isin(LANGUAGE_CODES), F.lower("declared"))
    own = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), known.alias("declared"), "address",
                      F.coalesce("host", F.lit("")).alias("host"), "text")
    languages, models = pair_models(own)
    slim = own.drop("text")
    rows = stored(own.mapInArrow(_text_evidence(models, slim.columns), slim.select(
        "*", F.lit(True).alias("has_letters"), F.array(F.lit(0.0)).alias("evidence")).schema), "language-evidence") \
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|^([^.]*)$", 0)) \
        .withColumn("evidence", _sum(F.col("evidence"), _named("declared", languages, DECLARED_TRUST),
                                     _named("address", languages, ADDRESS_TRUST)))

    # Pages of each language by host, by domain and altogether.
    best = F.array_position("evidence", F.array_max("evidence"))
    count = [F.count_if(F.col("best") == i + 1).alias(f"n{i}") for i in range(len(languages))]
    hosts = rows.where("has_letters").select("domain", "host", best.alias("best")).groupBy("domain", "host").agg(*count)
    total = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]
    domains = hosts.groupBy("domain").agg(*total)
    everywhere = [n or 0 for n in domains.agg(*total).first()]
    corpus = [(n + 1) / (sum(everywhere) + len(languages)) for n in everywhere]

    def smoothed(parent: list[Column]) -> list[Column]:
        pages = sum((F.col(f"n{i}") for i in range(len(languages))), F.lit(0))
        return [(F.col(f"n{i}") + PRIOR_PAGES * p) / (pages + PRIOR_PAGES) for i, p in enumerate(parent)]

    by_domain = domains.select("domain", *[p.alias(f"p{i}") for i, p in enumerate(smoothed([F.lit(p) for p in corpus]))])
    by_host = hosts.join(by_domain, "domain").select(
        "host", F.transform(F.array(*smoothed([F.col(f"p{i}") for i in range(len(languages))])), lambda p: F.log(p)).alias("habit"))

    unknown = F.array(*[F.lit(float(np.log(p))) for p in corpus])
    fused = rows.join(by_host, "host", "left") \
        .withColumn("evidence", _sum(F.col("evidence"), F.coalesce("habit", unknown))) \
        .withColumn("top", F.array_max("evidence"))
    names = F.array(*[F.lit(name) for name in languages])
    odds = F.aggregate("evidence", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    return fused.withColumn("language", F.get(names, (F.array_position("evidence", F.col("top")) - 1).cast("int"))) \
        .withColumn("probability", 1 / odds) \
        .select("doc_id", "row_key", "language", "probability",
                (F.col("has_letters") & (F.col("language") != OTHER) & (F.col("probability") > ACCEPT)).alias("accepted"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence columns of a table with ``doc_id``, ``text``, ``lang`` and ``source``."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("address"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence columns of web pages with ``page_id``, ``url`` and ``html``.

    The markup's language is the ``lang`` attribute of ``<html>``; the address
    suggests one by a two-letter first folder or, without it, a two-letter
    top-level domain.
    """
    def given(value: Column) -> Column:
        return F.when(value != "", F.lower(value))

    url = F.col("url")
    folder = F.regexp_extract(url_path(url), r"^/([A-Za-z]{2})(/|$)", 1)
    country = F.regexp_extract(url_host(url), r"\.([a-z]{2})$", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return pages.select(
        F.col("page_id").alias("doc_id"), text.alias("text"),
        given(F.regexp_extract("html", r"(?is)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1)).alias("declared"),
        F.coalesce(given(folder), given(country)).alias("address"), url_host(url).alias("host"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` whose language is identified; columns are unchanged."""
    accepted = identify_languages(document_evidence(docs)).where("accepted") \
        .select(F.col("row_key").alias("__key")).distinct()
    return docs.withColumn("__key", row_key("doc_id", "text")).join(accepted, "__key", "left_semi").drop("__key")


def language_id_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language, its probability and acceptance of every document of ``documents``."""
    return identify_languages(document_evidence(read_table(spark, folder, "documents"))).drop("row_key")


def page_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page of ``pages``, from text, markup, address and host."""
    return identify_languages(page_evidence(read_table(spark, folder, "pages"))) \
        .drop("row_key").withColumnRenamed("doc_id", "page_id")
