"""Made-up documents for the corpus jobs, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, keys int, a long, kept_text string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts: copies, shared lines and passages, runs, empty, NULL and long ones."""
    rng = random.Random(7)
    words = ["the", "of", "and", "Érable", "straße", "x,", "İdea", *["w" + str(i) for i in range(300)]]

    def passage(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = [passage(45) for _ in range(3)]
    line = "A line that many documents share"
    out: list[tuple[int, str | None]] = [
        (0, None), (1, ""), (2, "   \n\t "), (3, "one"), (4, "a " * 400), (5, "a " * 90), (6, passage(6000)),
        (7, "b c " * 60), (8, "x\x1cy\x85z <|endoftext|> a   b\n\n c "), (9, "\n".join([line] * 5))]
    for i in range(10, 60):
        parts = [passage(rng.randrange(1, 80)) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(1, rng.choice(shared))
        if i % 4 == 0:
            parts.insert(2, "\n" + (f"  {line.upper()}\t" if i % 8 else line) + "\n")
        out.append((i, rng.choice(out)[1] if i % 7 == 0 else " ".join(parts)))
    base = passage(300)
    out += [(60 + i, base.replace("the", "teh", i)) for i in range(6)]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with columns whose names the jobs use inside."""
    rows = [(i, t, "en" if i % 2 else None, f"host{i % 3}.example.com" if i % 5 else None, len(t or ""), "r", i, i, "k")
            for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Rows with NULL and repeated ids and NULLs everywhere else."""
    rows = [(None, None), (None, "some words of a text"), (5, "some words of a text"), (5, "some words of a text"),
            (5, None), (None, None), (6, "other words")]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
