"""People registered several times under a mistyped RUN or surname.

Two spellings at most one typing error apart have a common remainder: the text
itself or the text without one of its characters.  So entries meet on their
first name and such a remainder of the RUN, a few small groups each, and only
those are compared.  Entries that agree in all three values are one spelling and
compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchrules.operators.graph import connected_components
from batchrules.operators.relational import tasks_for


def remainders(text: Column) -> Column:
    """The text and every text that lacks one of its characters."""
    length = F.length(text)
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)))
    return F.array_distinct(F.when(length > 0, F.array_append(shorter, text)).otherwise(F.array(text)))


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether two texts are equal or differ by one missing, extra, wrong or exchanged character."""
    # The first place where they differ, and the text with that character and the next exchanged.
    length = F.length(a)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, length)) == b)
    return (F.levenshtein(a, b) <= 1) | ((length == F.length(b)) & swapped)


def mistyped_customers(register: DataFrame) -> DataFrame:
    """All entries of people who have two or more, with the person's smallest ``entrada``.

    ``register`` has ``entrada``, ``numrun``, ``pnombre`` and ``appaterno``.
    Entries are linked if the first names are equal and RUN and first surname are
    each at most one typing error apart; entries linked through others are one
    person, too.  Names are compared without outer blanks and regardless of case.
    Entries that lack one of the values are linked with nothing.
    """
    values = ["_run", "_first", "_last"]
    entries = register.select(
        "entrada", "numrun", "appaterno", F.col("numrun").cast("string").alias("_run"),
        F.lower(F.trim("pnombre")).alias("_first"), F.lower(F.trim("appaterno")).alias("_last"))
    # An entry has about ten remainders of its RUN.
    tasks = tasks_for(10 * register.count(), register.sparkSession)
    spellings = entries.dropna(subset=values).repartition(tasks, *values).groupBy(*values).agg(F.min("entrada").alias("_node"))
    keyed = spellings.withColumn("_key", F.explode(remainders(F.col("_run")))).repartition(tasks, "_first", "_key")
    other = keyed.select("_first", "_key", *[F.col(c).alias(f"{c}2") for c in ("_node", "_run", "_last")])
    links = keyed.join(other, on=["_first", "_key"]).where(F.col("_node") < F.col("_node2")) \
        .where(one_typing_error(F.col("_run"), F.col("_run2")) & one_typing_error(F.col("_last"), F.col("_last2"))) \
        .select("_node", "_node2")
    people = spellings.join(connected_components(links).withColumnRenamed("node", "_node"), on="_node", how="left") \
        .select(*values, F.coalesce("component", "_node").alias("persona"))
    named = entries.join(people, on=values)
    several = named.groupBy("persona").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return named.join(several, on="persona").select(
        F.col("entrada").cast("long"), F.col("persona").cast("long"), F.col("numrun").cast("long"), "appaterno")
