"""From raw documents to training shards in five stages.

Each stage takes the documents that the stage before kept, and its result is
written to the session's shared folder before the next one starts, so a lost
executor never costs more than one stage. ``sf_dir`` is the folder that holds
the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.llm.decontamination import without_benchmark
from leasehold.llm.mixing import mixture, word_count
from leasehold.llm.near_duplicates import without_near_duplicates
from leasehold.llm.quality import quality_model, quality_scores
from leasehold.llm.rows import packed, written
from leasehold.llm.sharding import hilbert_shards

SHARDS = 8
LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are likelier bad than good by what ``labels`` marks."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_scores(packed(docs, text=docs["text"]), model)
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return without_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixture(docs, word_count(docs["text"]), F.array(docs["source"]), [docs["doc_id"]])


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents by source, language and length and cut them into shards."""
    return hilbert_shards(docs, ["source", "lang", "n_chars"], SHARDS, ties=["doc_id"])


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mix", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
