"""Exact top-k search over factor vectors without scoring every pair.

Queries and candidates are hashed into blocks of bounded size, and each task
receives one (query block, candidate block) pair.  It arranges the candidates
in small groups of similar vectors.  The smallest and largest value of each
component in a group, and its longest vector, give an upper bound for its
scores, and a group whose bound stays below a query's ``k``-th best score so far
is passed over.  Other pairs are scored in single precision, and those that may
be among the best again in double.  So the lists are exact, but only a small
share of the pairs is ever scored.

Vectors travel packed, many to a row, and each query leaves a task as one row
with its list.  Exclusions (for example items a user has already seen) travel
to the single task that scores that pair, so even a user with a huge history
is spread over all candidate blocks.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most vectors of either side in one task, least queries in one, and queries searched at once in it.
DEFAULT_BLOCK_ROWS, LEAST_QUERY_ROWS, DEFAULT_CHUNK_ROWS = 1 << 21, 4096, 1024
#: A block has at least one query to so many candidates, which bounds how often candidates are copied.
CANDIDATES_PER_QUERY = 32
#: Candidates in a group of similar ones, and groups scored at once.
GROUP_ROWS, GROUPS_PER_STEP = 128, 8
_QUERY, _CANDIDATE, _EXCLUDED = range(3)
_LISTS = pa.schema({"qid": pa.int32(), "best": pa.list_(pa.struct({"cost": pa.float64(), "cid": pa.int32()}))})


def _unit(features: DataFrame) -> DataFrame:
    """Vectors scaled to unit length; zero vectors are dropped."""
    norm = F.sqrt(F.aggregate(F.col("features"), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x))
    return (features.withColumn("_n", norm).where(F.col("_n") > 0)
            .withColumn("features", F.transform("features", lambda x: (x / F.col("_n")).cast("float")))
            .drop("_n"))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block and batch with all its ids and vectors."""
    for batch in batches:
        packed = [(block, rows["id"].to_numpy(np.int32).tobytes(),
                   np.stack(rows["features"].to_numpy()).astype(np.float32).tobytes())
                  for block, rows in batch.groupby("block")]
        yield pd.DataFrame(packed, columns=["block", "ids", "vectors"])


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(rows["ids"]), np.int32)
    return ids, np.frombuffer(b"".join(rows["vectors"]), np.float32).reshape(len(ids), -1)


def _similar_order(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which every ``size`` neighbours are similar, by halving at the most spread component."""
    order, parts = np.arange(len(vectors)), [(0, len(vectors))]
    while parts:
        start, end = parts.pop()
        if end - start > size:
            rows = order[start:end]
            own = vectors[rows]
            half = -(-(end - start) // size) // 2 * size
            order[start:end] = rows[np.argpartition(own[:, own.var(axis=0).argmax()], half)]
            parts += [(start, start + half), (start + half, end)]
    return order


def _tiered_order(vectors: np.ndarray, lengths: np.ndarray, size: int, arranged: int | None = None) -> np.ndarray:
    """Longest rows first, in tiers that are each as large as all before; within a tier ``size`` neighbours are similar.

    Few vectors are long, and short ones are seldom among the best, so whole tiers can be passed over.
    Tiers from place ``arranged`` on stay in order of length, for a caller that may never reach them.
    """
    order, tier = np.argsort(-lengths, kind="stable"), size
    while tier < min(len(order), arranged or len(order)):
        rows = order[tier:2 * tier]
        order[tier:2 * tier] = rows[_similar_order(vectors[rows], size)]
        tier *= 2
    return order


def _places(order: np.ndarray) -> np.ndarray:
    """Where each row stands in ``order``."""
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return places


def best_candidates(queries: np.ndarray, candidates: np.ndarray, k: int, excluded: tuple[np.ndarray, np.ndarray],
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of queries, with the rows and scores of their ``k`` best candidates in any order.

    ``excluded`` holds query rows and candidate rows that must not meet.
    Places without a candidate have the score minus infinity.
    """
    reach = np.linalg.norm(candidates.astype(np.float64), axis=1)
    order = _tiered_order(candidates, reach, GROUP_ROWS, GROUPS_PER_STEP * GROUP_ROWS)
    candidates, reach = candidates[order], reach[order]
    starts = np.arange(0, len(candidates), GROUP_ROWS)
    reach = np.maximum.reduceat(reach, starts)
    longest = reach.max()
    lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
    # a query's length does not change its list, so queries of one direction go together
    directions = (queries / np.where(lengths > 0, lengths, 1)[:, None]).astype(np.float32)
    turn = _similar_order(directions, chunk_rows)
    hidden, behind = _places(turn)[excluded[0]], _places(order)[excluded[1]]
    by_query = np.argsort(hidden, kind="stable")
    hidden, behind = hidden[by_query], behind[by_query]
    ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def ranges_of_tier(first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest components of the tier's groups, which are formed when a query first gets there."""
        if first not in ranges:
            tier = slice(first * GROUP_ROWS, last * GROUP_ROWS)
            if first:
                similar = _similar_order(candidates[tier], GROUP_ROWS)
                order[tier], candidates[tier] = order[tier][similar], candidates[tier][similar]
                moved = np.flatnonzero((behind >= tier.start) & (behind < tier.stop))
                behind[moved] = tier.start + np.argsort(similar)[behind[moved] - tier.start]
                reach[first:last] = np.maximum.reduceat(
                    np.linalg.norm(candidates[tier].astype(np.float64), axis=1), starts[first:last] - tier.start)
            ranges[first] = tuple(f.reduceat(candidates[tier], starts[first:last] - tier.start).astype(np.float64)
                                  for f in (np.minimum, np.maximum))
        return ranges[first]

    # most that the scores of scaled vectors can be off in single precision
    slack = (queries.shape[1] + 8) * np.finfo(np.float32).eps
    for i in range(0, len(queries), chunk_rows):
        rows = turn[i:i + chunk_rows]
        own, size = queries[rows].astype(np.float64), lengths[rows] * longest
        size[size == 0] = 1
        part = slice(*np.searchsorted(hidden, (i, i + chunk_rows)))
        scores, found = np.full((len(rows), k), -np.inf), np.zeros((len(rows), k), np.int64)
        bar = np.full(len(rows), -np.inf)
        first, last = 0, min(GROUPS_PER_STEP, len(starts))
        # tier by tier, until all that follow are too short for every query
        while first < last and len(wanted := np.flatnonzero(lengths[rows] * reach[first:].max() * (1 + 1e-12) > bar)):
            some, (low, high) = own[wanted], ranges_of_tier(first, last)
            # a little more than the true bound, for rounding
            bounds = np.minimum(high @ np.maximum(some, 0).T + low @ np.minimum(some, 0).T,
                                np.outer(reach[first:last], lengths[rows[wanted]])) + 1e-12 * size[wanted]
            promising = np.argsort(-(bounds @ (1 / size[wanted])))
            bounds = np.maximum.reduceat(bounds[promising], np.arange(0, last - first, GROUPS_PER_STEP))
            group = behind[part] // GROUP_ROWS - first
            inside = np.flatnonzero((group >= 0) & (group < last - first))
            step_of = _places(promising)[group[inside]] // GROUPS_PER_STEP
            by_step = np.argsort(step_of, kind="stable")
            row, place = hidden[part][inside][by_step] - i, behind[part][inside][by_step]
            edges = np.searchsorted(step_of[by_step], np.arange(len(bounds) + 1))
            for step, bound in enumerate(bounds):
                open_ = wanted[bound > bar[wanted]]
                if not len(open_):
                    continue
                groups = first + np.sort(promising[step * GROUPS_PER_STEP:(step + 1) * GROUPS_PER_STEP])
                at = (starts[groups][:, None] + np.arange(GROUP_ROWS)).ravel()
                at = at[at < len(candidates)]
                rough = directions[rows[open_]] @ (candidates[at] / max(longest, np.finfo(float).tiny)).astype(np.float32).T
                barred = slice(edges[step], edges[step + 1])
                if barred.start < barred.stop:
                    spot = np.full(len(rows), -1)
                    spot[open_] = np.arange(len(open_))
                    spot = spot[row[barred]]
                    rough[spot[spot >= 0], np.searchsorted(at, place[barred][spot >= 0])] = -np.inf
                least = bar[open_] / size[open_] - slack
                fresh = np.flatnonzero(np.isneginf(least))
                if len(fresh) and len(at) > k:
                    least[fresh] = np.partition(rough[fresh], len(at) - k, axis=1)[:, len(at) - k] - 2 * slack
                query, column = np.divmod(np.flatnonzero(rough > least.astype(np.float32)[:, None]), len(at))
                query, column = open_[query], at[column]
                new = np.einsum("ij,ij->i", own[query], candidates[column].astype(np.float64))
                better = new > bar[query]
                query, column, new = query[better], column[better], new[better]
                if not len(query):
                    continue
                touched, begin, count = np.unique(query, return_index=True, return_counts=True)
                line, slot = np.repeat(np.arange(len(touched)), count), k + np.arange(len(query)) - np.repeat(begin, count)
                both = np.pad(scores[touched], ((0, 0), (0, count.max())), constant_values=-np.inf)
                ids = np.pad(found[touched], ((0, 0), (0, count.max())))
                both[line, slot], ids[line, slot] = new, column
                top = np.argpartition(both, count.max(), axis=1)[:, count.max():]
                scores[touched], found[touched] = np.take_along_axis(both, top, 1), np.take_along_axis(ids, top, 1)
                bar[touched] = scores[touched].min(axis=1)
            first, last = last, min(2 * last, len(starts))
        yield rows, order[found], scores


def _search_block(k: int, skip_same_id: bool, chunk_rows: int):
    def run(rows: pa.Table) -> pa.Table:
        block, lists = rows.to_pandas(), [_LISTS.empty_table()]
        packed, ex = block[block["kind"] != _EXCLUDED], block[block["kind"] == _EXCLUDED]
        if packed["kind"].nunique() == 2:
            (qids, queries), (cids, candidates) = (_unpack(packed[packed["kind"] == kind]) for kind in (_QUERY, _CANDIDATE))
            apart = ex["id"].to_numpy(), ex["other"].to_numpy()
            if skip_same_id:
                apart = np.append(apart[0], qids), np.append(apart[1], qids)
            apart = pd.Index(qids).get_indexer(apart[0]), pd.Index(cids).get_indexer(apart[1])
            known = (apart[0] >= 0) & (apart[1] >= 0)
            for rows, found, scores in best_candidates(queries, candidates, k, (apart[0][known], apart[1][known]), chunk_rows):
                ids = cids[found]
                order = np.lexsort((ids, -scores), axis=1)
                ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
                listed = np.isfinite(scores)
                sizes = listed.sum(axis=1)
                ends = np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32)
                entries = pa.StructArray.from_arrays([pa.array(-scores[listed]), pa.array(ids[listed])], ["cost", "cid"])
                lists.append(pa.table([pa.array(qids[rows[sizes > 0]]), pa.ListArray.from_arrays(ends, entries)], _LISTS))
        return pa.concat_tables(lists)
    return run


def top_k_lists(queries: DataFrame, candidates: DataFrame, k: int, exclude: DataFrame | None = None,
                cosine: bool = False, skip_same_id: bool = False,
                block_rows: int = DEFAULT_BLOCK_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For every query vector, one row with the ``k`` candidates of highest score, best first.

    ``queries`` and ``candidates`` have columns ``id INT, features
    ARRAY<FLOAT>`` with distinct ids; ``exclude`` holds (``qid``, ``cid``)
    pairs that must not be listed.  The score is the dot product, or the
    cosine when ``cosine`` (zero vectors then take part on neither side).
    Returns ``qid`` and ``best``, an array of ``cost`` (the score with its
    sign turned) and ``cid``.  Listed candidates with equal scores are in id
    order; which of several equal ones is listed last is arbitrary.  Queries
    without any candidate have no row.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if cosine:
        queries, candidates = _unit(queries), _unit(candidates)
    nq = max(1, queries.count())
    nc = max(1, candidates.count())
    bq = math.ceil(nq / min(block_rows, max(LEAST_QUERY_ROWS, nc // CANDIDATES_PER_QUERY)))
    bc = math.ceil(nc / block_rows)

    def block_of(col: str, n: int):
        # one type on every side, because the hash of a number depends on its type
        return F.pmod(F.xxhash64(F.col(col).cast("int")), F.lit(n)).cast("int")

    def packed(vectors: DataFrame, n: int) -> DataFrame:
        return vectors.select(block_of("id", n).alias("block"), F.col("id").cast("int").alias("id"), "features").mapInPandas(
            _pack, "block int, ids binary, vectors binary")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    none = F.lit(None).cast("int")
    parts = packed(queries, bq).select(
        F.col("block").alias("qb"), every(bc).alias("cb"), F.lit(_QUERY).alias("kind"), "ids", "vectors",
        none.alias("id"), none.alias("other"))
    parts = parts.unionByName(packed(candidates, bc).select(
        every(bq).alias("qb"), F.col("block").alias("cb"), F.lit(_CANDIDATE).alias("kind"), "ids", "vectors",
        none.alias("id"), none.alias("other")))
    if exclude is not None:
        nothing = F.lit(None).cast("binary")
        parts = parts.unionByName(exclude.select(
            block_of("qid", bq).alias("qb"), block_of("cid", bc).alias("cb"), F.lit(_EXCLUDED).alias("kind"),
            nothing.alias("ids"), nothing.alias("vectors"), F.col("qid").cast("int").alias("id"),
            F.col("cid").cast("int").alias("other")))
    lists = parts.groupBy("qb", "cb").applyInArrow(
        _search_block(k, skip_same_id, chunk_rows), "qid int, best array<struct<cost: double, cid: int>>")
    if bc == 1:
        return lists
    return lists.groupBy("qid").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))


def blocked_top_k(queries: DataFrame, candidates: DataFrame, k: int, **options) -> DataFrame:
    """:func:`top_k_lists` with a row per entry: ``qid, rank, cid, score``, rank 1 the best."""
    return (top_k_lists(queries, candidates, k, **options).select("qid", F.posexplode("best").alias("at", "e"))
            .select("qid", (F.col("at") + 1).alias("rank"), F.col("e.cid").alias("cid"), (-F.col("e.cost")).alias("score")))


def as_lists(lists: DataFrame, id_name: str, item_name: str = "nid") -> DataFrame:
    """Lists of :func:`top_k_lists` with ``recommendations`` as ARRAY<STRUCT<item INT, rating FLOAT>>, best first."""
    return lists.select(F.col("qid").alias(id_name), F.transform(
        "best", lambda e: F.struct(e["cid"].alias(item_name), (-e["cost"]).cast("float").alias("rating")))
        .alias("recommendations"))
