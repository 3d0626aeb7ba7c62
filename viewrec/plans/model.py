"""Training and scoring of the collaborative-filtering model.

The model is Spark MLlib's alternating least squares: explicit feedback
with raw view counts as ratings (rank 10, 5 iterations, lambda 0.01 by
default, with lambda scaled by each user's and item's rating count).  MLlib
partitions ratings and factors into user and item blocks and exchanges
only factor blocks between iterations, so training scales with the number
of filled cells.  Everything here works on the numeric ids attached by
:mod:`viewrec.plans.interactions`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewrec.operators.split import hash_split
from viewrec.operators.vectors import as_lists, blocked_top_k, top_k_lists
from viewrec.functions.counts import parse_view_count
from viewrec.plans.interactions import (
    extract_tables, prepare_interactions, prepare_interactions_per_row, rating_rows,
)
from viewrec.workspace import materialize, new_run_dir

RANK, MAX_ITER, REG_PARAM, SEED = 10, 5, 0.01, 42
SPLIT_WEIGHTS = (0.8, 0.2)


@dataclass(frozen=True)
class ModelSettings:
    """ALS settings; the defaults are those of the recommender job."""

    rank: int = RANK
    max_iter: int = MAX_ITER
    reg_param: float = REG_PARAM
    seed: int = SEED
    implicit: bool = False
    alpha: float = 1.0
    blocks: int | None = None


def train_test_split(ratings: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SEED) -> DataFrame:
    """Label each rating row ``train`` or ``test`` by a hash of its row id."""
    return hash_split(ratings, "id", weights, seed, ("train", "test"), "split")


def fit_als(train: DataFrame, settings: ModelSettings = ModelSettings()) -> ALSModel:
    """Fit ALS on rating rows ``user_id, nid, _views``.

    The seed is always set: the library default is derived from a string
    hash that changes between processes.  Scoring drops pairs with an
    unseen user or item instead of returning NaN.  Without an explicit
    block count, users and items are split into as many blocks as the
    cluster runs tasks at once (at least 10), so each iteration's factor
    exchange uses the whole cluster.
    """
    blocks = settings.blocks or max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param,
              implicitPrefs=settings.implicit, alpha=settings.alpha, seed=settings.seed,
              numUserBlocks=blocks, numItemBlocks=blocks,
              userCol="user_id", itemCol="nid", ratingCol="_views", coldStartStrategy="drop")
    data = train.select(F.col("user_id").cast("int"), F.col("nid").cast("int"),
                        F.col("_views").cast("float"))
    return als.fit(data)


def factors(model: ALSModel) -> DataFrame:
    """One row per (side, id): the learned ``features`` of every user and item."""
    return (model.userFactors.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(model.itemFactors.select(F.lit("item").alias("side"), "id", "features")))


def recommend_top_k(model: ALSModel, k: int = 100, users: DataFrame | None = None, **blocks: int) -> DataFrame:
    """Per trained user, the ``k`` items with the highest predicted rating, best first.

    Seen items stay in.  The lists come from the block-wise search of
    :mod:`viewrec.operators.vectors` -- each task searches one block of items
    for one block of users and passes over items that cannot be among the best --
    so no cartesian product of users and items is planned.  ``users`` (a column
    ``user_id``) limits the lists to those users.
    """
    queries = model.userFactors
    if users is not None:
        queries = queries.join(users.select(F.col("user_id").cast("int").alias("id")).distinct(), "id")
    return as_lists(top_k_lists(queries, model.itemFactors, k, **blocks), "user_id")


def cold_start_scoring(model: ALSModel, test: DataFrame) -> DataFrame:
    """Predictions for test rows whose user and item both have factors."""
    scored = model.transform(test.select(F.col("user_id").cast("int").alias("user_id"),
                                         F.col("nid").cast("int").alias("nid"),
                                         F.col("_views"), F.col("user_id").alias("_u"),
                                         F.col("nid").alias("_i")))
    return scored.select(F.col("_u").alias("user_id"), F.col("_i").alias("nid"), "_views", "prediction")


def holdout_rmse(scored: DataFrame, test: DataFrame) -> DataFrame:
    """Holdout size, scored rows, coverage and RMSE, as one row.

    Test rows and scored rows are stacked and reduced by one aggregate, so
    the result needs no join.
    """
    stacked = (test.select(F.lit(0).alias("_k"), F.lit(None).cast("double").alias("_e"))
               .unionByName(scored.select(F.lit(1).alias("_k"),
                                          (F.col("_views") - F.col("prediction")).cast("double").alias("_e"))))
    agg = stacked.agg(F.count(F.when(F.col("_k") == 0, 1)).alias("n_test"),
                      F.count(F.when(F.col("_k") == 1, 1)).alias("n_scored"),
                      F.avg(F.when(F.col("_k") == 1, F.col("_e") * F.col("_e"))).alias("_mse"))
    return agg.select("n_test", "n_scored",
                      F.when(F.col("n_test") > 0, F.col("n_scored") / F.col("n_test")).alias("coverage"),
                      F.sqrt("_mse").alias("rmse"))


def precision_at_k(lists: DataFrame, test: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision and recall at ``k`` over users with a list and a test item.

    Listed and held items are stacked and reduced by user and item, so the
    lists, which are costly to find, are read once.
    """
    listed = lists.select(F.col("user_id").cast("int").alias("user_id"), F.explode_outer("recommendations.nid").alias("nid"),
                          F.lit(1).alias("listed"), F.lit(0).alias("held"))
    held = test.select(F.col("user_id").cast("int").alias("user_id"), F.col("nid").cast("int").alias("nid"),
                       F.lit(0).alias("listed"), F.lit(1).alias("held"))
    items = listed.unionByName(held).groupBy("user_id", "nid").agg(F.max("listed").alias("listed"), F.max("held").alias("held"))
    users = (items.groupBy("user_id")
             .agg(F.max("listed").alias("lists"), F.sum("held").alias("n_test"),
                  F.sum(F.col("listed") * F.col("held")).alias("hits"))
             .where("lists = 1 and n_test > 0"))
    return users.agg(F.count(F.lit(1)).alias("users"),
                     F.avg(F.col("hits") / F.lit(float(k))).alias("precision"),
                     F.avg(F.col("hits") / F.col("n_test")).alias("recall"))


def recommend_unseen(model: ALSModel, ratings: DataFrame, k: int = 20, **blocks: int) -> DataFrame:
    """Per trained user, the ``k`` best-scored items the user has no rating row for.

    A user who has rated every item gets an empty list.  ``blocks`` sets the
    block and chunk rows of the search.
    """
    seen = ratings.select(F.col("user_id").alias("qid"), F.col("nid").alias("cid")).distinct()
    lists = as_lists(top_k_lists(model.userFactors, model.itemFactors, k, exclude=seen, **blocks), "user_id")
    nothing = F.array().cast(lists.schema["recommendations"].dataType)
    return (model.userFactors.select(F.col("id").alias("user_id")).join(lists, "user_id", "left")
            .withColumn("recommendations", F.coalesce("recommendations", nothing)))


def similar_items(model: ALSModel, k: int = 10, **blocks: int) -> DataFrame:
    """Per item with a non-zero vector, the ``k`` most cosine-similar other items."""
    items = model.itemFactors
    ranked = blocked_top_k(items, items, k, cosine=True, skip_same_id=True, **blocks)
    return ranked.select(F.col("qid").alias("nid"), F.col("rank").cast("int").alias("rank"),
                         F.col("cid").alias("similar_nid"), F.col("score").alias("similarity"))


def _solver(rank: int, reg: float):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def solve(sums: pd.Series, n: pd.Series) -> pd.Series:
        stacked = np.stack(sums.to_numpy()).astype(np.float64)
        a = stacked[:, : rank * rank].reshape(-1, rank, rank)
        b = stacked[:, rank * rank:]
        a = a + (reg * n.to_numpy(dtype=np.float64))[:, None, None] * np.eye(rank)[None, :, :]
        x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pd.Series(list(x.astype(np.float32)))
    return solve


def fold_in_users(item_factors: DataFrame, ratings: DataFrame, known_users: DataFrame,
                  rank: int = RANK, reg: float = REG_PARAM) -> DataFrame:
    """Factor vectors for users without one, from their ratings and fixed item factors.

    Each new user's vector solves ``(sum y yT + reg * n * I) x = sum r y``.
    The ``rank*rank + rank`` sums are ordinary column aggregates, partially
    aggregated in every map task, so a user with a huge history never forms
    one large group; only the small per-user systems reach Python, where
    NumPy solves a whole Arrow batch of them at once.
    """
    new = (ratings.select(F.col("user_id").cast("int").alias("user_id"),
                          F.col("nid").cast("int").alias("id"), F.col("_views").cast("double").alias("r"))
           .join(known_users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
           .join(item_factors.select("id", "features"), "id"))
    f = F.col("features")
    terms = [(f[i // rank] * f[i % rank]).alias(f"s{i}") for i in range(rank * rank)]
    terms += [(F.col("r") * f[j]).alias(f"s{rank * rank + j}") for j in range(rank)]
    width = rank * rank + rank
    sums = (new.select("user_id", *terms).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(width)]))
    solve = _solver(rank, reg)
    return sums.select(F.col("user_id"),
                       solve(F.array(*[F.col(f"s{i}").cast("double") for i in range(width)]),
                             F.col("n")).alias("features"))


def save_model(model: ALSModel, path: str) -> None:
    """Store a fitted model (its user and item factors and settings), replacing ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> ALSModel:
    """A model stored by :func:`save_model`; scoring still drops unseen users and items."""
    return ALSModel.load(path).setColdStartStrategy("drop")


def tune_als_params(train: DataFrame, ranks=(5, 10, 20), reg_params=(0.01, 0.1, 1.0),
                    validation_share: float = 0.25, seed: int = SEED, max_iter: int = MAX_ITER) -> DataFrame:
    """Validation RMSE of each (rank, lambda) setting and the best one.

    The validation rows are a hash split of the training rows by row id, so
    the search repeats exactly.  Each setting is one distributed fit; the
    grid itself is a short loop.  Ties go to the lowest rank, then lambda.
    """
    spark = train.sparkSession
    labelled = hash_split(train, "id", (1.0 - validation_share, validation_share), seed + 1,
                          ("fit", "validate"), "part").cache()
    fit_rows = labelled.where(F.col("part") == "fit")
    val_rows = labelled.where(F.col("part") == "validate")
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="_views", predictionCol="prediction")
    results = []
    for rank in ranks:
        for reg in reg_params:
            model = fit_als(fit_rows, ModelSettings(rank=rank, reg_param=reg, seed=seed, max_iter=max_iter))
            scored = cold_start_scoring(model, val_rows).withColumn("_views", F.col("_views").cast("double"))
            rmse = evaluator.evaluate(scored) if scored.limit(1).count() else None
            results.append((int(rank), float(reg), None if rmse is None else float(rmse)))
    labelled.unpersist()
    finite = [r for r in results if r[2] is not None]
    best = min(finite, key=lambda r: (r[2], r[0], r[1])) if finite else None
    rows = [(r, g, e, best is not None and (r, g) == best[:2]) for r, g, e in results]
    return spark.createDataFrame(rows, "rank INT, reg_param DOUBLE, rmse DOUBLE, best BOOLEAN")


# --- the shared training pipeline over the extract tables ---------------------

@dataclass
class Trained:
    """A fitted model with the prepared rows, rating rows and split it came from."""

    prepared: DataFrame
    ratings: DataFrame
    split: DataFrame
    model: ALSModel

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def train_on(prepared: DataFrame, settings: ModelSettings = ModelSettings(), seed: int = SEED) -> Trained:
    """Ratings, hash split and fitted model for prepared interactions that are stored.

    Both are computed from the stored rows whenever they are read, and agree
    each time, so neither is written again.
    """
    ratings = rating_rows(prepared)
    split = train_test_split(ratings, SPLIT_WEIGHTS, seed)
    model = fit_als(split.where(F.col("split") == "train"), settings)
    return Trained(prepared, ratings, split, model)


def train_from_tables(spark: SparkSession, data_dir: str) -> Trained:
    return train_on(prepare_interactions(extract_tables(spark, data_dir)))


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = rating_rows(prepare_interactions(extract_tables(spark, data_dir)))
    return train_test_split(ratings).select("user_id", "nid", "_views", "split")


def run_als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors(train_from_tables(spark, data_dir).model)


def run_recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_top_k(train_from_tables(spark, data_dir).model, 100)


def run_cold_start_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_from_tables(spark, data_dir)
    return cold_start_scoring(t.model, t.test)


def run_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_from_tables(spark, data_dir)
    return holdout_rmse(cold_start_scoring(t.model, t.test), t.test)


def run_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_from_tables(spark, data_dir)
    return precision_at_k(recommend_top_k(t.model, 10), t.test, 10)


def run_recommend_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_from_tables(spark, data_dir)
    return recommend_unseen(t.model, t.ratings, 20)


def run_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_items(train_from_tables(spark, data_dir).model, 10)


def run_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_from_tables(spark, data_dir)
    return fold_in_users(t.model.itemFactors, t.ratings, t.model.userFactors)


def run_model_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store the model in the shared folder, reload it and score the holdout."""
    t = train_from_tables(spark, data_dir)
    path = new_run_dir(spark, "als-model")
    save_model(t.model, path)
    return cold_start_scoring(load_model(path), t.test)


def run_tune_als_params(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_from_tables(spark, data_dir)
    return tune_als_params(t.train)


def run_implicit_als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-preference model on view counts of at least 1, all rows used."""
    ratings = rating_rows(prepare_interactions(extract_tables(spark, data_dir)))
    model = fit_als(ratings.where(F.col("_views") >= 1), ModelSettings(implicit=True, alpha=1.0))
    return recommend_top_k(model, 100)


def run_als_per_row_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row ids, all rows trained: predictions follow a closed form of the count."""
    prepared = prepare_interactions_per_row(extract_tables(spark, data_dir))
    ratings = (prepared.withColumn("_views", parse_view_count("_views"))
               .where(F.col("_views").isNotNull()).select("id", "user_id", "nid", "_views"))
    ratings = materialize(ratings, "per-row-ratings")
    model = fit_als(ratings)
    scored = model.transform(ratings.select("id", F.col("user_id").cast("int"), F.col("nid").cast("int"),
                                            "_views"))
    return scored.select("id", "_views", F.col("prediction").cast("double").alias("prediction"))


def per_row_prediction(rating: float, iterations: int = MAX_ITER, reg: float = REG_PARAM) -> float:
    """Closed-form prediction of a rating trained alone as its own user and item."""
    x = [1.0]
    for _ in range(2 * iterations):
        x.append(rating * x[-1] / (x[-1] ** 2 + reg))
    return x[-2] * x[-1]
