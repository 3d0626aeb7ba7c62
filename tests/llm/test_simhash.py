import itertools

import numpy as np
import xxhash

from viewrec.llm.components import components
from tests.llm.conftest import prose
from viewrec.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_fingerprints, segments


def slow_fingerprint(text, shingle=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, distance=4):
    """Smallest index reachable over all pairs within the distance."""
    root = list(range(len(marks)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(marks)), 2):
        if (marks[i] ^ marks[j]).bit_count() <= distance:
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return [top(i) for i in range(len(marks))]


def test_odd_rows(odd_documents, no_documents):
    rows = sorted((r for r in odd_documents.select("doc_id", "text").collect() if r[0] is not None))
    marks = [slow_fingerprint(t) for _, t in rows]
    want = {rows[i][0]: (marks[i], rows[g][0]) for i, g in enumerate(groups(marks))}
    got = near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    for r in got:
        if r["doc_id"] is not None:
            assert (r["mark"] & (1 << 64) - 1, r["component_id"]) == want[r["doc_id"]]
    assert near_duplicates(no_documents).collect() == []


def test_links_connect_exactly_what_is_near(spark):
    random = np.random.default_rng(4)
    marks = {int(m) for m in random.integers(0, 2**63, 40)}
    for centre in list(marks)[:10]:
        for n in range(1, 9):
            flips = random.choice(64, n, replace=False)
            marks.add(centre ^ sum(1 << int(b) for b in flips))
    crowd = int(random.integers(0, 2**63))
    marks |= {crowd ^ sum(1 << int(b) for b in random.choice(12, 5)) for _ in range(400)}
    marks = sorted(marks)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = near_fingerprints(spark.createDataFrame([(m,) for m in signed], "mark long"), 4)
    rows = links.collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in rows)
    root = {r["node"]: r["root"] for r in components(links).collect()}
    got = [root.get(m, m) for m in signed]
    want = groups(marks)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_segments_cover_every_distance():
    for distance in range(1, 8):
        cuts = segments(distance)
        assert sum(radius + 1 for *_, radius in cuts) > distance
        assert sum(bits for _, bits, _ in cuts) == 64


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 400: 400, 500: 400}


def test_one_of_each_group_stays(odd_documents):
    kept = keep_one_of_each(odd_documents)
    ids = sorted(r[0] for r in kept.select("doc_id").where("doc_id is not null").collect())
    firsts = near_duplicates(odd_documents).where("doc_id = component_id").select("doc_id").distinct().collect()
    assert ids == sorted(r[0] for r in firsts)
    assert kept.columns == odd_documents.columns
    assert kept.where("doc_id is null").count() == 2


def test_texts_that_share_an_id_are_judged_apart(spark):
    rows = [(1, prose(1, 60)), (5, prose(1, 60)), (5, prose(2, 60)), (6, prose(3, 60)), (6, prose(4, 60)),
            (7, prose(4, 60)), (8, prose(5, 60)), (8, prose(5, 60)), (8, prose(5, 60).upper())]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"].lower()) for r in kept) == sorted(
        [(1, prose(1, 60)), (5, prose(2, 60)), (6, prose(3, 60)), (6, prose(4, 60)), (8, prose(5, 60))])


def test_fingerprint_ignores_case_and_spacing():
    assert fingerprint(b"A b\tC  d e", 4) == fingerprint(b"a B c D E", 4) == slow_fingerprint("a b c d e")
