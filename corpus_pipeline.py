"""Prepares a text corpus for language-model training, in four stages.

Each stage works on all rows that the one before it kept.  All but the last return
the columns of the documents table; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm.idfilter import without
from roomlens.llm.minhash import Similarity, near_duplicates
from roomlens.llm.packing import pack_documents
from roomlens.llm.quality import fit_grades, grade_texts
from roomlens.llm.queries import SURROGATE_KEY, ratings, tokenizer_file
from roomlens.llm.scratch import Scratch
from roomlens.llm.surrogates import replace_personal_data


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are more likely poor or toxic than good."""
    graded = grade_texts(docs, fit_grades(docs, ratings(spark, data_dir), levels=3))
    return graded.where(F.col("tail_probabilities")[1] >= 0.5).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies; of rows that repeat an id, one stays."""
    groups = near_duplicates(docs, Similarity(words=5, threshold=0.8))
    ids = groups.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id"))
    ids = ids.agg(F.min("kept").alias("kept"), F.count("*").alias("rows")).where("NOT kept OR rows > 1")
    changed = Scratch(spark, "near-duplicates").keep(ids, "changed")
    single = without(docs, changed, "doc_id")
    repeated = docs.join(changed.where("kept").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id"]).select(docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts made-up values in place of personal data and secrets."""
    replaced = replace_personal_data(docs, SURROGATE_KEY)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder, each written before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
