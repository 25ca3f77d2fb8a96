"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder), where folder holds the tables beside the documents,
and returns the documents it keeps with their columns; the last returns what the mix
takes of each. Stages are written to the shared folder, so a stopped run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import decontamination, mixing, near_duplicates, repeated_text, toxicity
from terrace.llm.words import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = toxicity.toxicity(toxicity.learn_lexicon(toxicity.labelled_texts(docs, labels)))
    return docs.where(score("text") < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that stand elsewhere too."""
    return remeasured(repeated_text.remove_repeats(docs))


def remeasured(docs: DataFrame) -> DataFrame:
    """docs with n_chars as the length of the text; columns keep their order and types."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mixing.mix_sources(docs)[1]


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
