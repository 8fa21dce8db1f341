"""From raw documents to token ids: a pipeline of corpus operators.

Each stage takes the session, the documents that the stage before left, and
the corpus folder (for labels).  Stages are written to shared storage one by
one, so a lost executor costs a few tasks of the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.config import discard, materialize
from roadwatch.llm import jobs, mixing, pii, quality, simhash
from roadwatch.llm.bpe import Bpe


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are more likely sound than poor.  A null text is
    judged like an empty one."""
    model = jobs.quality_model(spark, docs, sf_dir)
    return docs.where(quality.rate(model, F.col("text"))["tails"][0] >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one of the lowest
    id.  Null and empty texts are copies of one another."""
    return simhash.without_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = docs.withColumn("text", pii.masked(pii.train(pii.labelled_samples(spark)), F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources come to their targets."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document in the mix; none for a null or empty text."""
    return docs.select("doc_id", "source", Bpe(spark, jobs.tokenizer_path()).encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality", drop_poor_text),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        kept = materialize(stage(spark, docs, sf_dir))
        discard(docs)
        docs = kept
    return STAGES[-1][1](spark, docs, sf_dir)
