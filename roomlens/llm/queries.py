"""One job per operator, over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm.byte_pairs import decode_ids, encode_texts
from roomlens.llm.extract import extract_main_text
from roomlens.llm.language_model import cross_entropy_difference
from roomlens.llm.manifest import folded, hash_tree, row_digest, siblings
from roomlens.llm.minhash import Similarity, near_duplicates
from roomlens.llm.neighbours import nearest_neighbours
from roomlens.llm.packing import pack_documents
from roomlens.llm.quality import fit_grades, grade_texts
from roomlens.llm.segmentation import segment
from roomlens.llm.sharding import kd_shards
from roomlens.llm.surrogates import replace_personal_data
from roomlens.llm.vector_graph import near_vectors
from roomlens.llm.whitening import whiten

SURROGATE_KEY = "roomlens"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded ratings from the labels: 2 for good and not toxic, 1 for one of both, 0 for neither."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document, on a scale from 0 to 2, and how likely is it at least 1 or 2?"""
    docs = _documents(spark, data_dir)
    graded = grade_texts(docs.select("doc_id", "text"), fit_grades(docs, ratings(spark, data_dir), levels=3))
    tails = F.col("tail_probabilities")
    return graded.select(
        "doc_id", "expected_grade", tails[0].alias("p_fair"), tails[1].alias("p_good"), (tails[1] >= 0.5).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies (85 % of their 5-word shingles shared) of which?"""
    return near_duplicates(_documents(spark, data_dir), Similarity(words=5, threshold=0.85))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with made-up values in place of personal data and secrets."""
    return replace_personal_data(_documents(spark, data_dir), SURROGATE_KEY)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, similar documents side by side."""
    pieces = pack_documents(_documents(spark, data_dir), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, each holding texts alike in length, word length and line length.

    All copies of a text have the same measures, and so share a shard where its size allows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        *((F.char_length(text) - F.char_length(F.replace(text, F.lit(mark)))).alias(k) for k, mark in (("blanks", " "), ("breaks", "\n"))),
    )
    length = F.log1p("size")
    dimensions = [length, length - F.log1p("blanks"), length - F.log1p("breaks")]
    placed = kd_shards(rows, "size", dimensions, group="text_hash", id="doc_id", shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, without menus, adverts and other parts around it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more does each document read like the documents rated good than like the whole corpus?"""
    good = ratings(spark, data_dir).where("grade = 2")
    return cross_entropy_difference(_documents(spark, data_dir), good)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings have a cosine of 0.9 or more with which?"""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.9)


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of each document into subword pieces: score, length and checksum of each."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = segment(_documents(spark, data_dir), file.read(), best=4)
    return found.select("doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "exact")


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens does each document have, and do they spell its text again?  Checksums of both."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(_documents(spark, data_dir).select("doc_id", "text"), tokenizer).drop("text")
    decoded = decode_ids(encoded, tokenizer)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' hash tree, and whether each document still leads to its root.

    One document in seven is checked with a changed length, so its proof must fail.
    """
    docs = _documents(spark, data_dir)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields]
    leaves = docs.select(
        "doc_id", "lang", row_digest(*map(F.col, fields)).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, row_digest(*changed)).alias("changed_leaf"),
    )
    proofs = hash_tree(leaves, "leaf", group="lang", order="doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(F.col("path"), F.coalesce("changed_leaf", "leaf")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the eight directions in which they differ most, each with variance 1."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), count=8)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
