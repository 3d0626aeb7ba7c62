"""The text operators applied to whole stored tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.llm.boilerplate import drop_spread_lines
from viewrec.llm.mixing import mix_sources
from viewrec.llm.neighbours import nearest_neighbours
from viewrec.llm.packing import pack_documents
from viewrec.llm.pages import extract_main_text
from viewrec.llm.periodic import collapse_runs
from viewrec.llm.personal import find_personal_data
from viewrec.llm.quality import fit_grades, grade_documents, ratings_from_labels
from viewrec.llm.repeats import find_repeats
from viewrec.llm.search import search
from viewrec.llm.shards import assign_shards
from viewrec.llm.simhash import near_duplicates
from viewrec.workspace import table_path

#: Grade of a good document, and the probability of it that a document needs to stay.
GOOD, LEAST_PROBABILITY = 2, 0.5
SHINGLE_WORDS, FINGERPRINT_DISTANCE = 4, 4
SHARDS = 40
RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def rank_file() -> str:
    """The token ranks in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents likely to be good, by a grade model fitted on the labelled ones.

    Without enough labels to fit a model, every document stays.
    """
    graded = grade_documents(documents, fit_grades(documents, ratings_from_labels(labels)), GOOD)
    return graded.where(F.coalesce(F.col("tail_probability"), F.lit(1.0)) >= LEAST_PROBABILITY)


def run_extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    return (extract_main_text(_table(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def run_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the grade model lets pass, with expected grade and probability."""
    return (good_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
            .select("doc_id", "source", "expected_grade", "tail_probability"))


def run_assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; counts per shard are equal, and so are the mixtures."""
    return assign_shards(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when passages of 50 words that an earlier one holds are cut."""
    return find_repeats(_table(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_DISTANCE).select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document so that the sources reach their weights."""
    mix = mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source"), F.array("source"))
    sources = mix.sources.withColumnRenamed("source", "of")
    return mix.documents.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", F.col("words").alias("size"), "source_size", "target",
        (F.col("words") * F.col("copies")).alias("taken"), "source")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"), rank_file()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_drop_spread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return drop_spread_lines(_table(spark, data_dir, "documents"))


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every fiftieth document's whole text among all documents."""
    documents = _table(spark, data_dir, "documents")
    return search(documents, documents.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"), count=10)


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a digest of the certain ones."""
    certain = ("email", "ip", "card", "phone")
    found = find_personal_data(_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain],
        F.sha2(joined(of(*certain)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def collapsed_digests(documents: DataFrame) -> DataFrame:
    """Periodic stretches of every document: their number, the one of most turns, and digests of all and of the rest."""
    run = "struct<start:long,length:long,period:long>"
    most = F.reduce("runs", F.lit(None).cast(run), lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
