import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from viewrec.llm import search as module
from viewrec.llm.search import B, K1, search


def exact(documents, queries, count):
    def terms(text):
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    rows = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    frequency = Counter(t for _, c in rows for t in c)
    mean = sum(sum(c.values()) for _, c in rows) / len(rows)
    out = []
    for q, text in queries:
        asked, scored = set(terms(text)), []
        for i, c in rows:
            score = sum(math.log1p((len(rows) - frequency[t] + .5) / (frequency[t] + .5)) * c[t] * (K1 + 1)
                        / (c[t] + K1 * (1 - B + B * sum(c.values()) / mean)) for t in sorted(asked & set(c)))
            if score:
                scored.append((-round(score, 6), i))
        out += [(q, n + 1, i, pytest.approx(-s, abs=2e-6)) for n, (s, i) in enumerate(sorted(scored)[:count])]
    return out


def found(documents, queries, count):
    return sorted(tuple(r) for r in search(documents, queries, count).collect())


def test_stored_documents(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    queries = documents.where("doc_id % 10 = 0").withColumnRenamed("doc_id", "query_id")
    rows = [tuple(r) for r in documents.collect()]
    assert found(documents.repartition(3), queries, 10) == exact(rows, sorted(r for r in rows if r[0] % 10 == 0), 10)


def test_odd_rows_and_several_blocks(spark, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(module, "QUERY_BLOCK", 3)
    queries = odd_documents.where("doc_id <> 16").select(F.col("doc_id").alias("query_id"), "text", "rank")
    rows = [(r["doc_id"], r["text"]) for r in odd_documents.collect()]
    asked = sorted((r["query_id"], r["text"]) for r in queries.collect())
    assert found(odd_documents, queries, 4) == exact(rows, asked, 4)
    assert found(no_documents, queries, 4) == [] == found(odd_documents, queries.where("false"), 4)
