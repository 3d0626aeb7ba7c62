import time
from collections import defaultdict

from viewrec.llm.boilerplate import drop_spread_lines, spread_lines


def expected(rows, sites):
    held = defaultdict(set)
    for text, source in rows:
        for line in (text or "").split("\n"):
            held[line.strip(" ")].add(source)
    return [None if t is None else "\n".join(
        x for x in t.split("\n") if not x.strip(" ") or len(held[x.strip(" ")]) < sites) for t, _ in rows]


def test_lines_of_many_sites_go(spark):
    rows = []
    for i in range(400):
        lines = [f"own {i}", " everywhere ", f"at {i % 11 % 9}", "", f"few {i % 3}"]
        rows.append((i, "\n".join(lines), f"site{i % 13}" if i % 7 else None))
    # made up to stand on either side of the threshold
    rows += [(1000 + s * 100 + n, f"spread {s}", f"site{n}") for s in range(5, 16) for n in range(s)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in drop_spread_lines(documents, 10).collect()}
    assert got == dict(zip([r[0] for r in rows], expected([r[1:] for r in rows], 10)))


def test_odd_rows(odd_documents, no_documents):
    got = drop_spread_lines(odd_documents, 2)
    rows = odd_documents.collect()
    assert got.columns == [*odd_documents.columns, "n_lines_removed"]
    want = expected([(r["text"], r["source"]) for r in rows], 2)
    assert sorted(map(repr, zip([r["doc_id"] for r in rows], want))) == \
        sorted(repr((r["doc_id"], r["text"])) for r in got.collect())
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in got.collect())
    assert drop_spread_lines(no_documents).collect() == []


def test_long_texts_take_linear_time(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    documents = spark.createDataFrame([(i, text, f"site{i}") for i in range(2)], "doc_id long, text string, source string")
    began = time.time()
    assert [r["text"] for r in drop_spread_lines(documents, 2).collect()] == ["", ""]
    assert time.time() - began < 30


def test_no_python_in_the_plan(odd_documents):
    plan = spread_lines(odd_documents, 2)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
