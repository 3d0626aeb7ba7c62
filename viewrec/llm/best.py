"""Ask all parts of a table the same queries, block by block, and merge their best answers."""

from __future__ import annotations

from typing import Any, Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.workspace import new_run_dir

#: One row per query and part: its best rows, as score with the sign turned, and id.
SCHEMA = "query_id long, best array<struct<cost:double,id:long>>"


def answer_row(query_id: int, ids: np.ndarray, scores: np.ndarray) -> dict:
    return {"query_id": query_id, "best": [{"cost": -s, "id": i} for s, i in zip(scores.tolist(), ids.tolist())]}


def answer_frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["query_id", "best"])


def merge_best(answers: DataFrame, count: int, id_name: str) -> DataFrame:
    """``query_id``, ``rank`` from 1, the id and ``score`` of the ``count`` best, ties by smaller id."""
    merged = answers.groupBy("query_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, count).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_name), (-F.col("hit.cost")).alias("score"))


def answer_in_blocks(spark: SparkSession, blocks: int, read_block: Callable[[int], Any],
                     answer: Callable[[Broadcast], DataFrame], count: int, id_name: str) -> DataFrame:
    """The merged answers to all queries, one block of them at a time.

    ``read_block`` brings a block of bounded size to the driver, and ``answer``
    plans its answers from the copy sent to the tasks.  They are written before
    the next block is read.  So what the driver and the tasks hold, and each
    plan, stay the same however many queries there are.
    """
    folder = new_run_dir(spark, "answers")
    for block in range(blocks):
        shared = spark.sparkContext.broadcast(read_block(block))
        merge_best(answer(shared), count, id_name).write.parquet(f"{folder}/block={block}")
        shared.destroy()
    return spark.read.schema(f"query_id long, rank int, {id_name} long, score double").parquet(folder).select(
        "query_id", "rank", id_name, "score")
