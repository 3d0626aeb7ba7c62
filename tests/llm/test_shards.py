import zlib
from collections import Counter

from viewrec.llm.shards import ROW_BYTES, assign_shards, write_shards


def test_every_row_has_a_slot_and_counts_are_even(odd_documents, no_documents):
    got = assign_shards(odd_documents, 4).collect()
    assert len(got) == odd_documents.count()
    sizes = Counter(r["shard"] for r in got)
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
    texts = {(r["doc_id"], zlib.crc32((r["text"] or "").encode()), len((r["text"] or "").encode()) + ROW_BYTES)
             for r in odd_documents.collect()}
    assert {(r["doc_id"], r["text_crc32"], r["size"]) for r in got} == texts
    assert assign_shards(no_documents, 4).collect() == []


def test_every_shard_holds_the_mixture(spark):
    rows = [(i, "t", "big" if i % 10 else "small") for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    assigned = assign_shards(documents, 8)
    small = Counter(r["shard"] for r in assigned.collect() if source[r["doc_id"]] == "small")
    assert all(abs(small[s] - 50) <= 1 for s in range(8))
    again = {(r["doc_id"], r["shard"], r["slot"]) for r in assign_shards(documents.repartition(7), 8).collect()}
    assert again == {(r["doc_id"], r["shard"], r["slot"]) for r in assigned.collect()}


def test_written_shards_read_back(spark, odd_documents, tmp_path):
    named = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    write_shards(named, assign_shards(named, 3), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == named.count() and {r[0] for r in back.select("shard").distinct().collect()} == {0, 1, 2}
