"""Exact BM25 top-k search with an inverted index per shard and block-max pruning.

Each task builds the inverted index of its documents.  Document frequencies,
counts and lengths are summed over all shards, so a document scores the same
wherever it lies, and merging the shards' best answers is exact.

A shard's documents are scored in blocks, for many queries at once.  Documents
that hold the same of the shard's commonest terms stand together, so a block is
mostly of one language and its bounds are tight.  Rare terms are added up from
their postings.  Frequent terms are bounded first by
their largest impact in the block.  A query whose bound stays below the score
of its ``count``-th best document so far skips the block, as in block-max WAND.
Open blocks are scored in single precision first.  What may be among the best
is then scored exactly.
"""

from __future__ import annotations

from types import SimpleNamespace
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.llm.best import SCHEMA, answer_frame, answer_in_blocks, answer_row
from viewrec.llm.text import WordHasher, utf8
from viewrec.workspace import materialize

#: BM25 saturation and length normalisation.
K1, B = 1.2, 0.75
#: Queries answered in one pass, documents in a shard, and documents in a block.
QUERY_BLOCK, SHARD_ROWS, BLOCK_ROWS = 4096, 1 << 12, 128
#: Answers scored exactly at once.
EXACT_ROWS = 2048
#: Share of a shard's documents from which a term counts as frequent.
FREQUENT = 0.04
#: Commonest terms of a shard by which its documents are ordered.
ORDER_TERMS = 8
#: Scores are rounded so that copies of a document tie.
DECIMALS = 6
LEAST = 10.0 ** -DECIMALS
#: Relative error allowed for in scores of single precision; their true error is far smaller.
SLACK = 1e-3
_SHARD = ("ids array<long>, lengths array<int>, terms array<long>, found array<int>, rows binary, counts binary")


def _terms(hasher: WordHasher, text) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(hasher.words(utf8(text)), return_counts=True)


def _index_shard(ids: list, texts: list) -> dict:
    """Postings sorted by term; documents ordered by the common terms they hold, then by length."""
    hasher = WordHasher(fold=True)
    found = [_terms(hasher, text) for text in texts]
    terms, counts = np.concatenate([t for t, _ in found]), np.concatenate([c for _, c in found])
    rows, lengths = np.repeat(np.arange(len(ids)), [len(t) for t, _ in found]), np.array([c.sum() for _, c in found])
    by_term = np.argsort(terms, kind="stable")
    distinct, sizes = np.unique(terms, return_counts=True)
    ends = np.cumsum(sizes)
    holds = np.zeros((ORDER_TERMS, len(ids)), bool)
    for common, t in zip(holds, np.argsort(-sizes, kind="stable")):
        common[rows[by_term[ends[t] - sizes[t]:ends[t]]]] = True
    order = np.lexsort((lengths, *holds[::-1]))
    place = np.empty(len(ids), np.uint16)
    place[order] = np.arange(len(ids))
    return {"ids": np.asarray(ids)[order], "lengths": lengths[order].astype(np.int32),
            "terms": distinct.view(np.int64), "found": sizes.astype(np.int32), "rows": place[rows[by_term]].tobytes(),
            "counts": counts[by_term].astype(np.uint32).tobytes()}


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, texts = [], []
    for batch in batches:
        ids += batch["doc_id"].tolist()
        texts += batch["text"].tolist()
        while len(ids) >= SHARD_ROWS:
            yield pd.DataFrame([_index_shard(ids[:SHARD_ROWS], texts[:SHARD_ROWS])])
            ids, texts = ids[SHARD_ROWS:], texts[SHARD_ROWS:]
    if ids:
        yield pd.DataFrame([_index_shard(ids, texts)])


def _query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(fold=True)
    for batch in batches:
        yield pd.DataFrame({"query_id": batch["query_id"],
                            "terms": [_terms(hasher, t)[0].view(np.int64) for t in batch["text"]]})


def queries_by_term(rows: pd.DataFrame) -> SimpleNamespace:
    """A block of queries as lists of (query, weight) per term."""
    ids, query = np.unique(rows["query_id"].to_numpy(), return_inverse=True)
    order = np.argsort(rows["term"].to_numpy(), kind="stable")
    terms, start = np.unique(rows["term"].to_numpy()[order], return_index=True)
    return SimpleNamespace(ids=ids, terms=terms, start=start, size=np.diff(np.append(start, len(order))),
                           query=query[order].astype(np.int32), weight=rows["weight"].to_numpy()[order])


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions start..start+size-1, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.concatenate(([0], np.cumsum(size)[:-1])), size)


def search_shard(shard: dict, queries: SimpleNamespace, count: int, mean_length: float) -> list[dict]:
    """The ``count`` best documents of the shard for every query that finds any."""
    ids, lengths, sizes = (np.asarray(shard[k]) for k in ("ids", "lengths", "found"))
    spread = -(-len(ids) // BLOCK_ROWS)
    _, mine, asked = np.intersect1d(np.asarray(shard["terms"]), queries.terms, return_indices=True)
    first = np.concatenate(([0], np.cumsum(sizes)))[mine]
    at = _ranges(first, sizes[mine])
    term = np.repeat(np.arange(len(mine), dtype=np.int32), sizes[mine])
    rows = np.frombuffer(shard["rows"], np.uint16)[at].astype(np.int32)
    counts = np.frombuffer(shard["counts"], np.uint32)[at].astype(np.float64)
    impact = counts * (K1 + 1) / (counts + (K1 * (1 - B + B * lengths / mean_length))[rows])
    del at, counts

    dense = np.flatnonzero(sizes[mine] >= FREQUENT * len(ids))
    place = np.full(len(mine), -1)
    place[dense] = np.arange(len(dense))
    often = place[term] >= 0
    impacts = np.zeros((len(dense), spread * BLOCK_ROWS))
    impacts[place[term[often]], rows[often]] = impact[often]
    weights = np.zeros((len(queries.ids), len(dense)))
    picked = _ranges(queries.start[asked[dense]], queries.size[asked[dense]])
    weights[queries.query[picked], np.repeat(np.arange(len(dense)), queries.size[asked[dense]])] = queries.weight[picked]
    largest = impacts.reshape(len(dense), spread, BLOCK_ROWS).max(axis=2)
    bounds = weights @ largest

    # only the postings of rare terms are still needed, block by block
    rest = np.flatnonzero(~often)
    rest = rest[np.argsort(rows[rest] // BLOCK_ROWS, kind="stable")]
    term, rows, impact = term[rest], rows[rest], impact[rest]
    edges = np.searchsorted(rows // BLOCK_ROWS, np.arange(spread + 1))
    del rest, often
    best = np.zeros((len(queries.ids), count))
    rough_weights = weights.astype(np.float32)
    hits: list[tuple] = []
    for block in range(spread):
        posting = slice(edges[block], edges[block + 1])
        own = asked[term[posting]]
        pair = _ranges(queries.start[own], queries.size[own])
        cell = queries.query[pair] * BLOCK_ROWS + np.repeat(rows[posting] % BLOCK_ROWS, queries.size[own])
        rare = np.bincount(cell, queries.weight[pair] * np.repeat(impact[posting], queries.size[own]),
                           len(queries.ids) * BLOCK_ROWS).astype(float).reshape(-1, BLOCK_ROWS)
        bar = np.maximum(best.min(axis=1) * (1 - SLACK), LEAST / 2)
        open_ = np.flatnonzero(rare.max(axis=1) + bounds[:, block] >= bar)
        held = np.flatnonzero(largest[:, block])
        rough = rare[open_] + (rough_weights[np.ix_(open_, held)]
                               @ impacts[held, block * BLOCK_ROWS:(block + 1) * BLOCK_ROWS].astype(np.float32))
        some = np.flatnonzero(rough.max(axis=1) >= bar[open_])
        open_, rough = open_[some], rough[some]
        both = np.concatenate((best[open_], rough), axis=1)
        best[open_] = np.partition(both, both.shape[1] - count, axis=1)[:, -count:]
        query, row = np.nonzero(rough >= np.maximum(best[open_].min(axis=1) * (1 - SLACK), LEAST / 2)[:, None])
        hits.append((open_[query], row + block * BLOCK_ROWS, rare[open_[query], row], rough[query, row]))
    query, row, score, rough = map(np.concatenate, zip(*hits))
    last = rough >= best.min(axis=1)[query] * (1 - SLACK)
    query, row, score = query[last], row[last], score[last]
    for i in range(0, len(query), EXACT_ROWS):
        part = slice(i, i + EXACT_ROWS)
        score[part] += np.einsum("ij,ji->i", weights[query[part]], impacts[:, row[part]])
    score = np.round(score, DECIMALS)
    found = score >= LEAST
    query, row, score = query[found], row[found], score[found]
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    starts = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1]))) if len(query) else []
    return [answer_row(int(queries.ids[query[s]]), ids[row[s:e][:count]], score[s:e][:count])
            for s, e in zip(starts, np.append(starts[1:], len(query)))]


def search(documents: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents that score highest by BM25 for each query text.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and
    ``text``.  Terms are runs of letters and digits, blind to the case of A-Z,
    and each distinct term of a query counts once.  Returns ``query_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``, ties by smaller ``doc_id``.

    Only documents that share a term are found, so missing and empty texts
    find nothing and are not found.  Rows without an id take no part.
    Repeated document rows are answers each, and repeated query ids are one
    query with the terms of all.  Other columns are ignored.
    """
    index = materialize(documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
                        .mapInPandas(_build, _SHARD), "index")
    totals = index.agg(
        F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    rows, mean_length = totals[0] or 0, max((totals[1] or 0) / max(totals[0] or 0, 1), 1e-9)
    asked = (queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text")
             .mapInPandas(_query_terms, "query_id long, terms array<long>")
             .select("query_id", F.explode("terms").alias("term")).distinct())
    frequency = (index.select(F.explode(F.arrays_zip("terms", "found")).alias("t"))
                 .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.found").alias("df")))
    weight = F.log1p((F.lit(rows) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = asked.join(frequency, "term").select("query_id", "term", weight.alias("weight"))
    total = queries.select("query_id").distinct().count()
    blocks = -(-total // QUERY_BLOCK) or 1
    weighted = materialize(weighted.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))), "queries")

    def read_block(block: int) -> SimpleNamespace:
        return queries_by_term(weighted.where(F.col("block") == block).drop("block").toArrow().to_pandas())

    def answer(part: Broadcast) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard in batch.to_dict("records"):
                    yield answer_frame(search_shard(shard, part.value, count, mean_length))

        return index.mapInPandas(run, SCHEMA)

    return answer_in_blocks(index.sparkSession, blocks, read_block, answer, count, "doc_id")
