"""Token counts of documents, remembered by content in a growing cache table.

The cache holds (content digest, tokenizer version, n_tokens).  A run looks up
the digest of every text, encodes each missing text once, appends the new
counts to the cache and joins the counts to the documents.  Appending is the
last write, so a stopped run leaves a usable cache; counts are a function of
content and tokenizer, so concurrent runs can only add equal rows.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table
from batchrules.llm.encoding import piece_encoder, slices
from batchrules.session import new_work_path

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
TOKEN_LIMIT = 512


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file: another vocabulary never reuses old counts."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def _count(tokenizer_path: str):
    def run(batches):
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = [len(ids) // 4 for a, b in slices(texts) for ids in encoder.encode(texts[a:b])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``docs`` with ``n_tokens`` of each text; new texts are added to the cache.

    ``cache_path`` is a Parquet folder, created by the first run.  The text is
    compared as stored: tokenizers tell apart even Unicode forms, so the only
    normalization is that NULL equals empty text (no tokens).  ``doc_id`` may
    be NULL or repeated.  A column ``n_tokens`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    # An empty append creates the folder, so that the first run can read it.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path) \
        .where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One document stands for all copies of a missing text.  Choosing it by id
    # lets partial aggregates shrink a text held by many documents to one row
    # per task before the shuffle, and each chosen text moves once.
    missing = docs.select(digest.alias("digest"), "doc_id") \
        .groupBy("digest").agg(F.min("doc_id").alias("doc_id")) \
        .join(cache, "digest", "left_anti")
    one_text = docs.select("doc_id", digest.alias("digest"), text.alias("text")).alias("d") \
        .join(missing.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
              & (F.col("d.digest") == F.col("m.digest"))) \
        .select("d.digest", "d.text")
    one_text.mapInArrow(_count(tokenizer_path), "digest binary, n_tokens long") \
        .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")) \
        .select("digest", F.lit(version).alias("tokenizer"), "n_tokens") \
        .write.mode("append").parquet(cache_path)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_path) \
        .where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    own = docs.drop("n_tokens")
    return own.withColumn("__digest", digest) \
        .join(counts.withColumnRenamed("digest", "__digest"), "__digest", "left") \
        .select(*own.columns, "n_tokens")


def token_counts_query(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document of ``documents``: bytes, tokens, and whether it exceeds the limit."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer, new_work_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
