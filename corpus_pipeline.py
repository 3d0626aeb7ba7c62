"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before kept, with all its columns.  Missing and
empty texts, repeated rows and empty tables pass each stage as its operator
says; extra columns are handed on unchanged.  :func:`run` writes each result to
the shared folder before the next stage reads it, so a failure repeats one
stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.llm.boilerplate import drop_spread_lines
from viewrec.llm.jobs import FINGERPRINT_DISTANCE, SHINGLE_WORDS, good_documents, rank_file
from viewrec.llm.mixing import mix_sources
from viewrec.llm.packing import pack_documents
from viewrec.llm.simhash import keep_one_of_each
from viewrec.workspace import materialize, table_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the grade model finds toxic or of low quality."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return good_documents(rows, spark.read.parquet(table_path(sf_dir, "labels"))).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many sources share."""
    cleaned = drop_spread_lines(docs)
    return cleaned if "n_lines_removed" in docs.columns else cleaned.drop("n_lines_removed")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs, SHINGLE_WORDS, FINGERPRINT_DISTANCE)


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the source weights ask for; one taken twice is two rows."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    mixed = mix_sources(rows, F.array("source")).documents
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2,048 tokens."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the stored documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
