"""Prepares documents for training: quality rules, removal of repeated passages,
one document of each near-duplicate group, and packing into token sequences.

Each stage takes (spark, docs, data_dir). Its result is written as Parquet and read
again as the next stage's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import line_dedup, near_duplicates, packing, quality
from gridcast.session import new_work_dir
from gridcast.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality.assess(rows).where("quality.kept").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    rows = docs.select(F.struct(*others).alias("row"), "doc_id", "text")
    cleaned = line_dedup.remove_repeats(rows)
    left = cleaned.where((F.col("removed_chunks") == 0) | F.col("text").rlike(r"[^ \t-\r]")).select("doc_id", "text", "row.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that pairs of neighbouring words link at 80% overlap,
    which copies with up to about one word in twenty changed reach, and one row of
    those that repeat an id and text. Rows without an id all stay."""
    marked = near_duplicates.near_duplicates(docs, words=2, percent=80).where("doc_id is not null")
    kept = marked.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("kept")).where("kept").checkpoint()
    single = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2048 tokens, a row per piece of a document."""
    return packing.pack(docs, packing.tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeats),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; gives the packed sequences."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
