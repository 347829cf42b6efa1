"""Reads, stored intermediates and row identities shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.session import new_work_path

# The white space that separates words and is trimmed from lines: blank, tab,
# line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later stages read the files, so a lost executor costs only its own tasks
    and a result used twice is computed once.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> Column:
    """Identity of a document row that also holds for NULL and repeated ids.

    Exact copies of a row share one key, and so one result.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def lower_ascii(text: Column) -> Column:
    """Text with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
