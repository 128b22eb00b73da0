"""From raw documents to a training corpus, stage by stage.

Each stage takes all documents that the one before kept and returns documents
again; ``run`` writes every stage as Parquet and reads it back, so a failure
repeats one stage at most.  The last stage adds how often a document should occur
in the training mixture; documents that shouldn't occur leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.columns import read_table, spare_name
from retailflow.llm.domain_mixing import mix_languages
from retailflow.llm.near_duplicates import keep_one_of_each
from retailflow.llm.personal_data import redact_personal_data
from retailflow.llm.quality_votes import keep_good
from retailflow.llm.template_leaks import drop_leaks
from retailflow.session import run_folder, small_batches


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    docs = docs.drop("rate", "copies")  # of an earlier mixture
    name = spare_name(docs, "mixing")
    mixed = mix_languages(docs, name=name)
    return mixed.where(F.col(name)["copies"] > 0).select(*docs.columns, f"{name}.rate", f"{name}.copies")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, root)
        with small_batches(spark):
            kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
