import random

import pytest

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ha") for b in ("lom", "rin", "sta", "tuk", "ver")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: copies, near copies, shared passages, nulls, blank and very long texts, clashing columns."""
    shared = prose(1, 60)
    long_text = prose(2, 30_000)
    rows = [
        (5, shared, "b"), (1, prose(3, 80), "a"), (2, f"{prose(4, 20)}\n{shared} {prose(5, 7)}", "a"),
        (3, prose(3, 80), None), (4, None, "a"), (6, "", "c"), (7, " \t\n", "a"), (8, long_text, "a"),
        (9, long_text + " end", "b"), (10, "one", "a"), (11, "one", "a"), (12, f"x {shared[5:]}", None),
        (13, "é ü 中文 🙂 " * 40, "c"), (14, None, None), (15, prose(1, 49), "a"),
        (16, prose(1, 50), "a"), (16, prose(1, 50), "a"), (None, prose(6, 70), "a"), (None, "no id", "b"),
    ]
    # columns named like what operators may use inside
    names = "_id long, Words string, _grade int, _text string, copies int, row int, doc_id long, text string, source string, n_chars long, rank int, size string, k int, h int"
    return spark.createDataFrame([(7, "y", 4, "t", 5, 6, *r, None, 1, "x", 2, 3) for r in rows], names)


@pytest.fixture(scope="session")
def large_ids(spark):
    """Made-up texts whose ids lose digits as floating-point numbers, in one batch with a missing id."""
    rows = [(2**60 + 1, prose(30, 70), "a"), (None, prose(31, 70), "a"), (2**60 + 3, prose(32, 70), "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
