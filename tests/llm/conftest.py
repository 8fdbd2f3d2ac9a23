"""Made-up documents with the odd rows that corpora hold."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, _row int, doc string"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented texts: plain ones, exact and near copies, shared passages, symbols, blanks and null."""
    rng = random.Random(5)
    words = ["".join(rng.choice(("ba", "do", "mi", "tur", "es", "la")) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.randint(12, 90))) for _ in range(40)]
    near = plain[3].split()
    near[len(near) // 2] = "changed"
    shared = " ".join(rng.choices(words, k=60))
    return [
        *plain, plain[0], plain[0], plain[1] + "\n" + plain[1], " ".join(near), plain[5] + "\n" + shared, shared + " " + plain[6],
        None, "", " \n\t ", "a", "a b c", "x" * 3000, "### $$$ %%% " * 30, "Straße 世界 \U0001f600 é \x1c ab  cd\n\n\nef",
        "Licensed under CC BY-NC 4.0. All rights reserved.", "This is released under the MIT License.",
        " ".join(rng.choices(words, k=4000)),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with further columns of awkward names."""
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", None)[i % 2], len(t or ""), "w", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)
