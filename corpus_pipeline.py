"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder) and works on everything that the one
before kept. ``run`` writes every stage's result as Parquet below the shared
folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import contamination, jobs, line_chunks, mixing, near_duplicates, toxicity
from feedlens.llm.storage import saved


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, folder), score="toxicity")
    return scored.where(F.col("toxicity") < jobs.TOXIC_FROM).drop("toxicity")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of an earlier one; those that had nothing else go."""
    cut = line_chunks.drop_repeated_passages(docs, removed="removed_passages")
    left = (F.col("removed_passages") == 0) | (F.trim("text") != "")
    return cut.where(left).drop("removed_passages").withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs, words=5, similarity=0.8)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark items make up less than a twentieth of."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.find_passages(docs, benchmark)
    return found.where(~jobs.contaminated()).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed 3:1:2 to 150% of the words; a document taken twice is there twice."""
    taken = mixing.mix_sources(docs, weights=[3, 1, 2], total_share=1.5, most=2)
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("copies", F.lit(1))))
    return taken.where(F.col("copies") > 0).select(*docs.columns, copy.alias("copy"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made of a folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
