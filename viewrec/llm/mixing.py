"""Choose documents so that overlapping sources reach target weights.

Documents are summed up by membership pattern, the set of sources that hold
them.  A min-cost flow routes each pattern's words to source quotas.  Every
further pass over the same words costs more, so text repeats only where a
quota cannot be met otherwise.  Within a pattern, a seeded order decides
which documents are taken once more.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.workspace import materialize

#: Hash ranges per pattern whose sizes are summed before one of them is looked at row by row.
RANGES = 1 << 12
#: Patterns up to which their rules are sent to every task; more of them are joined by a shuffle.
BROADCAST_PATTERNS = 100_000


@dataclass
class Mix:
    """``documents``: the input with ``words``, ``copies``; ``sources``: each with its size and target."""
    documents: DataFrame
    sources: DataFrame


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a size goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        weight = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = left * weights[i] / weight
        over = {i for i in open_ if targets[i] > most * sizes[i]}
        if not over:
            break
        for i in over:
            targets[i] = most * sizes[i]
        open_ -= over
    return targets


def route(capacity: list[int], members: list[list[int]], quotas: list[int], passes: int) -> list[int]:
    """Words each pattern gives, by min-cost flow from patterns to the quotas of their sources.

    Pass ``c`` over a pattern's words costs ``c`` per word.  Paths are
    augmented cheapest first, over a network of one node per pattern and source.
    """
    p, q = len(capacity), len(quotas)
    source, sink = p + q, p + q + 1
    to, room, cost, out = [], [], [], [[] for _ in range(p + q + 2)]

    def edge(a: int, b: int, most: int, price: int) -> None:
        for u, v, r, c in ((a, b, most, price), (b, a, 0, -price)):
            out[u].append(len(to))
            to.append(v)
            room.append(r)
            cost.append(c)

    for i, words in enumerate(capacity):
        for n in range(passes):
            edge(source, i, words, n + 1)
        for s in members[i]:
            edge(i, p + s, words * passes, 0)
    for s, quota in enumerate(quotas):
        edge(p + s, sink, quota, 0)

    while True:
        price, via, queue, waiting = {source: 0}, {}, deque([source]), {source}
        while queue:
            u = queue.popleft()
            waiting.discard(u)
            for e in out[u]:
                if room[e] and price[u] + cost[e] < price.get(to[e], 1 << 60):
                    price[to[e]], via[to[e]] = price[u] + cost[e], e
                    if to[e] not in waiting:
                        waiting.add(to[e])
                        queue.append(to[e])
        if sink not in price:
            break
        path, v = [], sink
        while v != source:
            path.append(via[v])
            v = to[via[v] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    given = [0] * p
    for e in out[source]:
        given[to[e]] += room[e ^ 1]
    return given


def route_apart(capacity: list[int], members: list[list[int]], quotas: list[int], passes: int) -> list[int]:
    """:func:`route` for each group of patterns that shared sources link.

    A flow never leaves its group, so the result is the same, and many sources
    that overlap little are many small networks.
    """
    leader = list(range(len(quotas)))

    def lead(s: int) -> int:
        while leader[s] != s:
            leader[s] = leader[leader[s]]
            s = leader[s]
        return s

    for own in members:
        for s in own[1:]:
            leader[lead(s)] = lead(own[0])
    linked = defaultdict(list)
    for i, own in enumerate(members):
        if own:
            linked[lead(own[0])].append(i)
    given = [0] * len(capacity)
    for group in linked.values():
        sources = sorted({s for i in group for s in members[i]})
        place = {s: at for at, s in enumerate(sources)}
        flows = route([capacity[i] for i in group], [[place[s] for s in members[i]] for i in group],
                      [quotas[s] for s in sources], passes)
        for i, flow in zip(group, flows):
            given[i] = flow
    return given


def mix_sources(documents: DataFrame, members: Column, weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, passes: int = 2, seed: int = 1) -> Mix:
    """How often to take each document so that the sources reach their targets.

    ``members`` is an array column with the sources that hold a document.
    Sources in code point order, a missing one last, weigh ``weights`` in
    turn and share ``share`` times all words.  A target stops at ``passes``
    times its source's words, and the others share the rest.  Reads
    ``doc_id`` and ``text``, keeps all other columns, and adds ``words`` and
    ``copies`` (0 to ``passes``), replacing columns of these names.

    Documents without words are never in the way of a target: they are taken
    as often as everything in their pattern.  Rows that repeat an id and text
    share their fate.  A document in no source is not taken.

    The driver sees one row per membership pattern and source, never
    documents.  Up to ``BROADCAST_PATTERNS`` patterns, the texts are not
    shuffled.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(
        "*", word_count(F.col("text")).alias("_mix_words"),
        F.coalesce(F.to_json(F.array_sort(F.array_distinct(members))), F.lit("")).alias("_mix_pattern"),
        F.array_sort(F.array_distinct(members)).alias("_mix_members"),
        F.xxhash64(F.lit(seed), "doc_id", F.crc32(text.cast("binary"))).alias("_mix_order"))
    # the words of a text are counted once for all that follows but the final choice
    narrow = materialize(keyed.select("_mix_pattern", "_mix_members", "_mix_words", "_mix_order", F.shiftright(
        "_mix_order", 64 - RANGES.bit_length() + 1).alias("range")), "sizes")
    patterns = sorted(narrow.groupBy("_mix_pattern").agg(
        F.first("_mix_members").alias("members"), F.sum("_mix_words").alias("words")).collect(),
        key=lambda r: r["_mix_pattern"])
    names = sorted({s for r in patterns for s in r["members"] or ()}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    inside = [[place[s] for s in r["members"] or ()] for r in patterns]
    sizes = [0] * len(names)
    for r, own in zip(patterns, inside):
        for i in own:
            sizes[i] += r["words"]
    total = share * sum(r["words"] for r, own in zip(patterns, inside) if own)
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], total, passes)
    given = route_apart([r["words"] for r in patterns], inside, [round(t) for t in targets], passes)

    plan = spark.createDataFrame(
        [(r["_mix_pattern"], *(divmod(g, r["words"]) if r["words"] else (passes if own else 0, 0)))
         for r, g, own in zip(patterns, given, inside)], "_mix_pattern string, every long, part long")
    everywhere = F.broadcast if len(patterns) <= BROADCAST_PATTERNS else lambda rules: rules
    # find the hash up to which documents are taken once more: first the range, then the row
    sums = narrow.groupBy("_mix_pattern", "range").agg(F.sum("_mix_words").alias("n"))
    running = Window.partitionBy("_mix_pattern").orderBy("range")
    upto = sums.withColumn("upto", F.sum("n").over(running))
    edge = (upto.join(plan, "_mix_pattern").where("upto > part and upto - n <= part")
            .select("_mix_pattern", "range", "part", (F.col("upto") - F.col("n")).alias("before")))
    row = Window.partitionBy("_mix_pattern").orderBy("_mix_order")
    cuts = (narrow.join(everywhere(edge), ["_mix_pattern", "range"])
            .withColumn("middle", F.col("before") + F.sum("_mix_words").over(row) - F.col("_mix_words") / 2)
            .groupBy("_mix_pattern")
            .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("part"), F.col("_mix_order"))),
                            F.min("_mix_order") - 1).alias("_mix_cut")))
    rule = plan.join(cuts, "_mix_pattern", "left").withColumnRenamed("every", "_mix_every").drop("part")
    once_more = F.coalesce((F.col("_mix_order") <= F.col("_mix_cut")).cast("long"), F.lit(0))
    keep = [c for c in documents.columns if c.lower() not in ("words", "copies")]
    chosen = keyed.join(everywhere(rule), "_mix_pattern").select(
        *keep, F.col("_mix_words").alias("words"),
        F.least(F.lit(passes), F.col("_mix_every") + once_more).cast("int").alias("copies"))
    return Mix(chosen, spark.createDataFrame(
        [(s, n, float(t)) for s, n, t in zip(names, sizes, targets)],
        "source string, source_size long, target double"))
