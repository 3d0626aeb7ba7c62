"""Approximate nearest neighbours by inner product, with a permutation index.

A vector is represented by the order of its nearest pivots.  For this it gets
one more component, which makes all lengths equal, so that long vectors, whose
inner products are large, count as near.  Each pivot's
inverted file lists the vectors that rank it among their nearest, with the
rank.  A query reads the files of its own nearest pivots, which adds up to the
footrule distance between the two orders.  The closest share of the vectors is
then ranked by exact inner product.

Every task indexes one part of the table and answers all queries for it.  The
query set travels in blocks of bounded size, and the parts' best answers are
merged.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.llm.best import SCHEMA, answer_frame, answer_in_blocks, answer_row
from viewrec.workspace import materialize

#: Queries sent to the tasks at once.
QUERY_BLOCK = 4096
#: Vectors indexed together.
PART_ROWS = 1 << 13


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows that can take part.

    Missing and zero vectors and those with missing or non-finite components
    are left out, as are rows without an id.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null").select("vec_id", vector.alias("vector"))
            .where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)))


def _evened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors in units of the longest length, with a component that brings each to length one."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))])


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    return np.argsort(-vectors @ pivots.T, axis=1, kind="stable")[:, :depth]


def _longest(vectors: DataFrame) -> float:
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return vectors.agg(F.sqrt(F.max(squares))).first()[0] or 1.0


def choose_pivots(vectors: DataFrame, count: int, longest: float) -> np.ndarray:
    """Evened vectors of ``count`` distinct rows at most, chosen by a hash, so reruns agree."""
    rows = (vectors.orderBy(F.xxhash64(F.lit(9), "vector"), "vec_id").limit(4 * count)
            .select("vector").toArrow().to_pandas()["vector"])
    dims = rows.map(len).mode()
    if not len(rows):
        return np.empty((0, 0))
    found = np.unique(np.stack([v for v in rows if len(v) == dims[0]]), axis=0)
    found = found[np.random.default_rng(9).permutation(len(found))[:count]]
    return _evened(found, longest)


class PermutationIndex:
    """Inverted files of one part of the table."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, depth: int, longest: float):
        self.ids, self.vectors, self.depth = ids, vectors, depth
        order = _nearest_pivots(_evened(vectors, longest), pivots, depth)
        flat = order.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        ends = np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1))
        row, rank = np.divmod(by_pivot, order.shape[1])
        rank = rank.astype(np.int32)
        self.files = [(row[a:b], rank[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def search(self, own: int, query: np.ndarray, order: np.ndarray, count: int, share: float):
        """The ``count`` best (ids, scores) among the ``share`` of rows nearest by footrule distance."""
        common = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            rows, ranks = self.files[pivot]
            common[rows] += self.depth - np.maximum(ranks, place)
        common[self.ids == own] = -1
        most = min(len(common), max(int(share * len(common)), 10 * count))
        # rows as near as the last one stay in, so copies of one vector are judged by their id
        bar = np.partition(common, len(common) - most)[len(common) - most]
        near = np.flatnonzero(common >= max(bar, 0))
        scores = np.einsum("ij,j->i", self.vectors[near], query)
        if len(near) > count:
            high = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
            near, scores = near[high], scores[high]
        best = np.lexsort((self.ids[near], -scores))[:count]
        return self.ids[near][best], scores[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, pivots: int = 256,
                       depth: int = 64, share: float = 0.2) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; see :func:`usable` for rows
    that take no part.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, ties by smaller ``vec_id``.  A query never finds its own id.
    Queries only find vectors of their own number of dimensions.  Repeated
    rows are answers each.

    ``pivots`` and ``share`` set the recall; ten times ``count`` rows are
    ranked exactly at least.  All rows are indexed, and
    pivots are the only sample.
    """
    base = materialize(usable(vectors), "vectors")
    asked = materialize(usable(queries), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    parts = base.coalesce(-(-base.count() // PART_ROWS) or 1)
    longest = _longest(base)
    chosen = choose_pivots(base, pivots, longest)
    shared_pivots = base.sparkSession.sparkContext.broadcast(chosen)

    def read_block(block: int) -> tuple[np.ndarray, list]:
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().to_pandas()
        return rows["vec_id"].to_numpy(), list(rows["vector"])

    def answer(shared: Broadcast) -> DataFrame:
        def part(ids: np.ndarray, table: np.ndarray) -> pd.DataFrame:
            fitted = shared_pivots.value
            if fitted.shape[1] != table.shape[1] + 1:
                fitted = np.eye(table.shape[1] + 1)
            index, found = PermutationIndex(ids, table, fitted, min(depth, len(fitted)), longest), []
            mine = [(i, v) for i, v in zip(*shared.value) if len(v) == table.shape[1]]
            if mine:
                # a query needs no length, as it ranks the same whatever its own
                orders = _nearest_pivots(np.stack([v for _, v in mine]), fitted[:, :-1], index.depth)
                for (own, query), order in zip(mine, orders):
                    near, scores = index.search(own, query, order, count, share)
                    found.append(answer_row(own, near, scores))
            return answer_frame(found)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held: dict[int, list] = {}
            for batch in batches:
                for dims, rows in batch.groupby(batch["vector"].map(len)):
                    own = held.setdefault(dims, [])
                    own.append((rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list())))
                    if sum(len(i) for i, _ in own) >= PART_ROWS:
                        yield part(*map(np.concatenate, zip(*held.pop(dims))))
            for own in held.values():
                yield part(*map(np.concatenate, zip(*own)))

        return parts.mapInPandas(run, SCHEMA)

    return answer_in_blocks(base.sparkSession, blocks, read_block, answer, count, "vec_id")
