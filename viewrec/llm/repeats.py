"""Exact removal of long passages that an earlier document already holds.

A passage of ``window`` words that starts in a document with a smaller id is
a repeat, and every word it covers goes.  The search anchors on fixed blocks:

1. A lossless sieve sets aside text that repeats nowhere.  Of the block-wide
   windows inside each passage only the one with the smallest hash is
   compared, so equal passages always compare the same one, and about one
   window in thirteen is shuffled.
2. In what is left, non-overlapping blocks of half a window are the index.
   Every rolling window of that width probes it.  Any passage of ``window``
   words holds one whole block, wherever the blocks of the other document
   happen to start.
3. Hits are extended to whole passages.  Each is attributed to the first
   document that holds it, and overlapping passages merge into maximal spans.

Every comparison is an aggregate over hashes (smallest and largest document
per hash), so a passage that a third of all documents share costs one row
per occurrence and never a pair of documents.  Its rows are not gathered in
one task either.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.llm.frequent import frequent_keys, join_summary
from viewrec.llm.text import WordHasher, utf8
from viewrec.workspace import materialize

_LAST = (1 << 63) - 1
_KEY = ["k", "part"]
SPANS = "array<struct<start:int,end:int>>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _grown(flags: np.ndarray, width: int) -> np.ndarray:
    """Positions covered by a run of ``width`` that starts at a flagged position."""
    edge = np.zeros(len(flags) + width, np.int32)
    at = np.flatnonzero(flags)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    return np.cumsum(edge)[:-1] > 0


def _profile(window: int, block: int):
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for part in texts:
            counts, digests, anchors = [], [], []
            for text in part:
                raw = utf8(text)
                words = raw.split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                low = (np.unique(_sliding_min(hasher.windows(hasher.words(raw), block), window - block + 1))
                       if len(words) >= window else np.empty(0, np.uint64))
                anchors.append(low.view(np.int64))
            yield pd.DataFrame({"n_words": counts, "digest": digests, "anchors": anchors})
    return run


def _probes(window: int, block: int):
    """Rolling windows in the sieved passages; ``block`` marks those that are index blocks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for k, part, text, anchors in zip(batch["k"], batch["part"], batch["text"], batch["anchors"]):
                rolling = hasher.windows(hasher.words(utf8(text)), block)
                open_ = np.isin(_sliding_min(rolling, window - block + 1).view(np.int64), anchors)
                at = np.flatnonzero(_grown(open_, window - block + 1))
                yield pd.DataFrame({"h": rolling[at].view(np.int64), "k": k, "part": part,
                                    "at": at.astype(np.int32), "block": at % block == 0})
    return run


def _passages(window: int, block: int):
    """Whole passages that hold a hit."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for k, part, text, hits in zip(batch["k"], batch["part"], batch["text"], batch["hits"]):
                whole = hasher.windows(hasher.words(utf8(text)), window)
                reach = np.zeros(len(whole) + window, bool)
                reach[np.asarray(hits)] = True
                # a passage starts at most window - block words before its block
                held = _grown(reach[::-1], window - block + 1)[: len(reach)][::-1]
                at = np.flatnonzero(held[: len(whole)])
                yield pd.DataFrame({"h": whole[at].view(np.int64), "k": k, "part": part, "at": at.astype(np.int32)})
    return run


def _cut(window: int):
    """Merge repeated passages into spans and digest the words outside them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, digests, spans = [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = utf8(text).split()
                flags = np.zeros(len(words), bool)
                flags[np.asarray(starts)] = True
                gone = _grown(flags, window)[: len(words)]
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                removed.append(int(gone.sum()))
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                digests.append(hashlib.sha256(b" ".join(w for w, g in zip(words, gone) if not g)).hexdigest())
            yield batch[_KEY].assign(cut_removed=removed, cut_digest=digests, cut_spans=spans)
    return run


def _shared(rows: DataFrame, condition: str = "true") -> DataFrame:
    """Rows whose hash ``h`` occurs in two documents and in a row that meets ``condition``."""
    def shared(part: DataFrame) -> DataFrame:
        return (part.groupBy("h").agg(F.min("k").alias("lo"), F.max("k").alias("hi"), F.max(F.expr(condition)).alias("ok"))
                .where("lo < hi and ok").select("h"))
    return join_summary(rows, "h", shared, frequent_keys(rows, "h"))


def _first_holders(passages: DataFrame) -> DataFrame:
    return passages.groupBy("h").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).where("lo < hi")


def find_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Spans of words that an earlier document already holds, one row per document.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the words outside the spans, joined by
    one space) and ``spans`` (word positions, end exclusive).

    A missing text has no words.  Documents without an id come after all
    others.  Rows with the same id never remove words from each other.  Texts
    shorter than ``window`` words are left whole.  Other columns are ignored.
    """
    block = window // 2
    source = documents.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("k"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("part"), "text")
    read = F.pandas_udf(_profile(window, block), "n_words long, digest string, anchors array<long>")
    profile = materialize(source.select("doc_id", *_KEY, read("text").alias("read")).select(
        "doc_id", *_KEY, "read.*"), "profile")

    # a copy of a whole earlier document needs no search
    told = join_summary(profile, "digest", lambda part: part.groupBy("digest").agg(F.min("k").alias("first")),
                        frequent_keys(profile.select(*_KEY, "doc_id", "digest"), "digest"))
    anchors = materialize(
        told.where(F.col("k") == F.col("first")).select(*_KEY, F.explode("anchors").alias("h")), "anchors")
    sieved = (_shared(anchors)
              .groupBy(*_KEY).agg(F.collect_set("h").alias("anchors")))
    texts = materialize(source.select(*_KEY, "text").join(sieved, _KEY).dropDuplicates(_KEY), "sieved")

    probes = materialize(
        texts.mapInPandas(_probes(window, block), "h long, k long, part long, at int, block boolean"), "probes")
    hits = _shared(probes, "block").groupBy(*_KEY).agg(F.collect_list("at").alias("hits"))
    passages = (texts.select(*_KEY, "text").join(hits, _KEY)
                .mapInPandas(_passages(window, block), "h long, k long, part long, at int"))
    passages = materialize(passages, "passages")
    later = (join_summary(passages, "h", _first_holders, frequent_keys(passages, "h")).where(F.col("k") > F.col("lo"))
             .groupBy(*_KEY).agg(F.collect_list("at").alias("starts")))
    cut = texts.select(*_KEY, "text").join(later, _KEY).mapInPandas(
        _cut(window), f"k long, part long, cut_removed long, cut_digest string, cut_spans {SPANS}")

    copy = (F.col("k") > F.col("first")) & (F.col("n_words") >= window)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    return told.join(cut, _KEY, "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("cut_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit("").cast("binary"), 256))
        .otherwise(F.coalesce("cut_digest", "digest")).alias("kept_sha256"),
        F.when(copy, whole).otherwise(F.coalesce("cut_spans", F.array().cast(SPANS))).alias("spans"))
