import random

import numpy as np
import pytest

from viewrec.llm.periodic import collapse_runs, lyndon_lengths, runs_of


def _runs(letters: list, least: int, turns: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period."""
    found = []
    for period in range(1, len(letters) // turns + 1):
        same = [x == y for x, y in zip(letters, letters[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                run, length = letters[start:i + period], i + period - start
                smallest = not any(run[q:] == run[:-q] for q in range(1, period))
                if smallest and length >= max(least, turns * period):
                    found.append((start, length, period))
                start = None
    return sorted(found)


def test_lyndon_lengths_match_brute_force():
    draw = random.Random(7)
    for _ in range(500):
        letters = draw.choices(range(draw.choice((1, 2, 4))), k=draw.randint(0, 25))
        ends = [next((j for j in range(i + 1, len(letters)) if letters[j:] < letters[i:]), len(letters))
                for i in range(len(letters))]
        assert lyndon_lengths(letters) == [end - i for i, end in enumerate(ends)]


def test_runs_match_brute_force():
    draw = random.Random(8)
    for _ in range(500):
        letters = draw.choices(range(draw.choice((1, 2, 3))), k=draw.randint(0, 40))
        assert [tuple(r) for r in runs_of(np.array(letters, int)).tolist()] == _runs(letters, 2, 2)


def test_collapsed_documents(spark):
    draw, rows = random.Random(9), []
    for doc_id in range(60):
        words: list[str] = []
        while len(words) < 150:
            words += draw.choices("abcdef", k=draw.randint(1, 14)) * draw.randint(1, 8)
            words += [str(draw.randrange(50)) for _ in range(draw.randint(0, 9))]
        rows.append((doc_id, " \n".join(words)))
    got = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        words = text.split()
        want = _runs(words, 24, 3)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[doc_id]["runs"]] == want
        assert got[doc_id]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_documents(spark, odd_documents, no_documents):
    rows = collapse_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count() and collapse_runs(no_documents).count() == 0
    assert {r["doc_id"]: (r["text"], r["runs"]) for r in rows if r["doc_id"] in (4, 6, 7, 10)} == {
        4: ("", []), 6: ("", []), 7: ("", []), 10: ("one", [])}
    assert [tuple(r) for r in rows if r["doc_id"] == 13] == [(13, [(0, 120, 3)], "é ü\u00a0中文 🙂")]
    with pytest.raises(ValueError):
        collapse_runs(odd_documents, turns=2)
