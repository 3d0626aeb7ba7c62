"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles.  Two documents are linked when their fingerprints differ in
few bits.  Fingerprints are cut into segments, and every segment value is
looked up together with its small Hamming ball.  The balls are sized so that
two fingerprints within the limit must meet in at least one table.  Full
distances are then verified inside each bucket.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.llm.components import components
from viewrec.llm.frequent import frequent_keys, join_summary
from viewrec.llm.text import utf8
from viewrec.workspace import materialize

SEED = 42
#: Rows of a bucket up to which all its pairs are compared at once.
SMALL_BUCKET = 64


def fingerprint(raw: bytes, shingle: int) -> int:
    """SimHash of one text; A-Z count as a-z, and a text without words gives zero."""
    words = raw.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(utf8(t), shingle) for t in part], np.uint64).view(np.int64))
    return run


def segments(distance: int) -> list[tuple[int, int, int]]:
    """(first bit, bits, ball radius) of each segment, for fingerprints up to ``distance`` apart.

    Radii plus one add up to more than ``distance``.  So if every segment
    differed by more than its radius, the whole would differ by more than
    ``distance``.  Looked-up segments with a ball are a little wider, which
    evens out the sizes of the answers.
    """
    balls = (distance + 1) // 2
    exact = distance + 1 - 2 * balls
    wide = 64 // (balls + exact) + (2 if balls and exact else 0)
    cuts, at = [], 0
    for i in range(balls + exact):
        left = balls + exact - i
        bits = wide if i < balls and left > 1 else (64 - at) // left
        cuts.append((at, bits, 1 if i < balls else 0))
        at += bits
    return cuts


def _keys(mark: Column, distance: int) -> Column:
    """Bucket keys of a fingerprint: each segment, and its neighbours with one more bit set.

    Two segments that differ in one bit meet because the one with the bit
    unset is also filed under the other's value.
    """
    def key(segment: int, value: Column) -> Column:
        return F.xxhash64(F.lit(segment), value)

    def with_neighbours(segment: int, own: Column, bits: int) -> Column:
        unset = F.filter(F.array(*[F.lit(1 << b).cast("long") for b in range(bits)]), lambda b: own.bitwiseAND(b) == 0)
        return F.transform(unset, lambda b: key(segment, own.bitwiseOR(b)))

    keys = []
    for segment, (first, bits, radius) in enumerate(segments(distance)):
        own = F.shiftrightunsigned(mark, first).bitwiseAND(F.lit((1 << bits) - 1)) if bits < 64 else mark
        keys.append(F.array(key(segment, own)))
        if radius:
            keys.append(with_neighbours(segment, own, bits))
    return F.concat(*keys)


def _spanning(marks: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that join what is connected in one bucket: at most one per fingerprint."""
    a, b, rest, open_ = [], [], marks, []
    while len(rest):
        if not open_:
            open_, rest = [rest[0]], rest[1:]
        mark = open_.pop()
        near = np.bitwise_count(rest ^ mark) <= distance
        found = rest[near]
        a.append(np.full(len(found), mark))
        b.append(found)
        open_.extend(found)
        rest = rest[~near]
    return a, b


def _links(distance: int):
    def compare(keys: np.ndarray, marks: np.ndarray) -> pd.DataFrame:
        start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        size = np.diff(np.append(start, len(keys)))
        a, b = [marks[:0]], [marks[:0]]
        for s, n in zip(start[size > SMALL_BUCKET], size[size > SMALL_BUCKET]):
            more = _spanning(marks[s:s + n], distance)
            a += more[0]
            b += more[1]
        few = np.repeat((size <= SMALL_BUCKET) & (size > 1), size)
        keys, marks = keys[few], marks[few]
        for lag in range(1, SMALL_BUCKET):
            same = keys[lag:] == keys[:-lag]
            if not same.any():
                break
            x, y = marks[lag:][same], marks[:-lag][same]
            near = np.bitwise_count(x ^ y) <= distance
            a.append(x[near])
            b.append(y[near])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the bucket that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            keys, marks = batch["key"].to_numpy(np.int64), batch["mark"].to_numpy(np.int64).view(np.uint64)
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[-1][0][-1] != keys[0]):
                held.append((keys[:last], marks[:last]))
                yield compare(*map(np.concatenate, zip(*held)))
                held = []
            held.append((keys[last:], marks[last:]))
        if held:
            yield compare(*map(np.concatenate, zip(*held)))
    return run


def near_fingerprints(marks: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``mark`` at most ``distance`` bits apart.

    Every link is verified.  Within a crowded bucket, only enough links are
    returned to connect what belongs together.  So a large group of near
    copies costs links in proportion to its size.
    """
    filed = marks.select("mark", F.explode(_keys(F.col("mark"), distance)).alias("key"))
    return (filed.repartition("key").sortWithinPartitions("key")
            .mapInPandas(_links(distance), "a long, b long").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``mark`` (the
    fingerprint as a signed long) and ``component_id``, the smallest
    ``doc_id`` reachable over links.

    Texts of fewer than ``shingle`` words vote with their one sequence.
    Missing texts and texts without words have fingerprint zero and are
    linked like any other.  Repeated rows stay.  A group in which no row has
    an id has no ``component_id``.  Other columns are ignored.
    """
    return _grouped(documents.select("doc_id", "text"), shingle, distance).select("doc_id", "mark", "component_id")


def _grouped(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """All columns but ``text``, with ``mark``, ``component_id`` and ``root``, which tells groups apart."""
    mark = F.pandas_udf(_fingerprints(shingle), "long")
    marked = materialize(documents.withColumn("mark", mark("text")).drop("text"), "marks")
    marks = marked.groupBy("mark").agg(F.min("doc_id").alias("first"))
    groups = components(near_fingerprints(marks.select("mark"), distance))
    rooted = materialize(marks.join(groups, marks["mark"] == groups["node"], "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root")), "roots")
    named = join_summary(rooted, "root", lambda part: part.groupBy("root").agg(F.min("first").alias("component_id")),
                         frequent_keys(rooted, "root"))
    return marked.join(named.drop("first"), "mark")


def keep_one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents with only the smallest ``doc_id`` of each near-duplicate group.

    All columns stay.  Of a group's rows that repeat this id one stays.  Rows
    that share an id but not a group are judged apart, so no text is lost to
    another's id.  Rows without an id cannot be told apart from the rest of
    their group, so they all stay.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    firsts = (_grouped(documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")), shingle, distance)
              .where("doc_id = component_id").groupBy("root", "doc_id").agg(F.min("text_key").alias("text_key")))
    named = keyed.where("doc_id is not null").join(
        firsts.select("doc_id", "text_key"), ["doc_id", "text_key"], "left_semi")
    return (named.dropDuplicates(["doc_id", "text_key"]).union(keyed.where("doc_id is null").select(*named.columns))
            .select("row.*"))
