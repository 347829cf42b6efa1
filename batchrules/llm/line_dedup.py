"""Removal of lines that many documents share, by levelled runs of line hashes.

``LineRuns`` is an incremental index: every batch of documents is reduced to
one row per distinct line key and written as a sorted run.  When a level holds
``fanout`` runs they are merged into one run of the next level, so an index of
n batches has about ``fanout * log(n)`` runs and every key is rewritten only
once per level.  Looking a batch up merge-joins it with the runs.

Runs hold hashes, never text, and everything is DataFrame operations: a line
found in a third of all documents is counted by partial aggregates and reaches
a shuffle as one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import WHITE, lower_ascii, read_table, row_key, stored

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
RUN_FANOUT = 4
BATCHES = 4


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def _hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes that together identify a line key."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


class LineRuns:
    """Levelled sorted runs of line hashes: documents holding the line, and the last one."""

    def __init__(self, spark: SparkSession, fanout: int = RUN_FANOUT):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        """All runs, newest level first."""
        return [run for level in self.levels for run in level]

    def add(self, occurrences: DataFrame) -> None:
        """Add a batch of (doc_id, h1, h2) rows as a run; a document comes in one batch only."""
        once = occurrences.select("doc_id", "h1", "h2").distinct()
        self._push(0, once.groupBy("h1", "h2").agg(
            F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc")))

    def _push(self, level: int, run: DataFrame) -> None:
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("h1", "h2"), "line-runs"))
        if len(self.levels[level]) >= self.fanout:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._push(level + 1, merged)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("h1", "h2").agg(
            F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))

    def shared(self, min_documents: int) -> DataFrame:
        """Keys held by at least ``min_documents`` documents, with the last of these."""
        return self._merge(self.runs()).where(F.col("documents") >= min_documents)

    def unseen(self, occurrences: DataFrame) -> DataFrame:
        """The rows of a new batch whose line is in no run (merge-anti-join of every run)."""
        return reduce(lambda left, run: left.join(run.hint("merge"), ["h1", "h2"], "left_anti"),
                      self.runs(), occurrences)


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                min_chars: int = MIN_LINE_CHARS, batches: int = BATCHES) -> DataFrame:
    """``docs`` with shared lines kept only in the largest ``doc_id`` holding them.

    Adds ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``; the
    other columns stay, and columns of these three names are replaced.  A line
    counts as shared if its key has ``min_chars`` characters or more and is in
    ``min_documents`` documents or more.  Documents are indexed in ``batches``
    batches.

    NULL or empty text is one empty line.  Rows with a NULL ``doc_id`` count
    together as one document that never keeps a shared line while a numbered
    one holds it.  Repeated rows count once and get the same result each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.drop("kept_text", "n_lines", "n_dropped")
    lines = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"),
                        F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))
    long_enough = lines.where(F.length("line") >= min_chars).withColumn("line", line_key(F.col("line"))) \
        .where(F.length("line") >= min_chars)
    occurrences = stored(
        long_enough.select("doc_id", "row_key", "line_no", *_hashes(F.col("line")),
                           F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")),
        "line-hashes")

    index = LineRuns(docs.sparkSession)
    for batch in range(batches):
        index.add(occurrences.where(F.col("batch") == batch))
    # Stored, so that a line that is everywhere can be joined in several tasks.
    shared = stored(index.shared(min_documents).select("h1", "h2", "last_doc"), "shared-lines")

    dropped = occurrences.join(shared, ["h1", "h2"]) \
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))) \
        .groupBy("row_key").agg(F.collect_set("line_no").alias("__dropped_lines"))
    kept_numbers = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), F.col("__dropped_lines"))
    # The split text is an argument of the outer function, so a text is split once, not once a line.
    kept_lines = F.transform(F.array(F.split(text, "\n", -1)),
                             lambda lines: F.array_join(F.transform(kept_numbers, lambda i: F.get(lines, i)), "\n"))
    joined = own.withColumn("__row_key", row_key("doc_id", "text")) \
        .join(dropped.withColumnRenamed("row_key", "__row_key"), "__row_key", "left") \
        .withColumn("n_lines", F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)
    return joined.select(
        *own.columns,
        F.when(F.col("__dropped_lines").isNull(), text).otherwise(F.get(kept_lines, F.lit(0))).alias("kept_text"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.when(F.col("__dropped_lines").isNull(), 0)
        .otherwise(F.size("__dropped_lines")).cast("long").alias("n_dropped"))


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: lines, dropped lines and a digest of the text kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
