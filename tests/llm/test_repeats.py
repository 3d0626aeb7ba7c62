import hashlib
import re

from viewrec.llm.repeats import find_repeats
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Compare every window of every document with all earlier documents."""
    last = float("inf")
    words = [(last if i is None else i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - window + 1):
            key = tuple(w[s:s + window])
            first[key] = min(first.get(key, last), i)
    out = []
    for (i, _), (k, w) in zip(rows, words):
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < k:
                gone.update(range(s, s + window))
        kept = " ".join(x for n, x in enumerate(w) if n not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(documents, window=50):
    rows = find_repeats(documents, window).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    return sorted(map(tuple, rows), key=repr)


def test_matches_every_window_on_odd_rows(odd_documents):
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    assert found(odd_documents) == expected(rows, 50)


def test_passages_at_every_alignment(spark):
    passage = prose(40, 11).split()
    rows = [(0, " ".join(passage))]
    for i in range(1, 40):
        cut = passage[i % 4: 9 + i % 3]
        rows.append((i, " ".join([prose(100 + i, i), *cut, prose(200 + i, 5), *cut[:7]])))
    rows.append((41, "same " * 60))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(documents, 8) == expected(rows, 8)


def test_stored_documents_keep_every_word_outside_spans(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    assert found(documents) == expected([tuple(r) for r in documents.collect()], 50)


def test_no_documents(no_documents):
    assert found(no_documents) == []
