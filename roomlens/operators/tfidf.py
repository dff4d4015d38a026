"""Unigram TF-IDF over a long document table, fitted separately per field.

Input rows are ``(id, field, text)`` with one row per document and field; a
null text is an empty document that still counts in N.  The weights are

    raw    = tf * (ln((1 + N) / (1 + df)) + 1)
    weight = raw / sqrt(sum of raw^2 over the document's terms)

Plan: texts are shuffled by id, then terms are exploded and counted per (id, field, term)
in place.  The counts are written once, as document frequencies (a combinable aggregate per
(field, term)) and weights both need them.  A vocabulary of at most H terms is
broadcast.  In a larger one, a common term appears in a large share of all documents, so
the idf table meets the term rows in two parts.  With P (document, term) pairs in total,
at most H terms can have a document frequency above P / H: those hot terms are broadcast
(a proven bound of H rows), and every other term joins through an ordinary shuffle in
which no key carries more than P / H rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.text import terms
from roomlens.operators.bounded import row_count_at_most
from roomlens.session import materialize

# At most this many terms are treated as hot (and broadcast) in the idf join.
DEFAULT_HOT_TERMS = 100_000


def term_frequencies(docs: DataFrame) -> DataFrame:
    """(id, field, term, tf) for every term occurring in a document."""
    exploded = docs.repartition("id").select("id", "field", F.explode(terms("text")).alias("term"))
    return exploded.groupBy("id", "field", "term").agg(F.count(F.lit(1)).alias("tf"))


def inverse_document_frequencies(docs: DataFrame, tf: DataFrame) -> DataFrame:
    """(field, term, df, idf) with N counted per field over all documents, empty ones included."""
    n_docs = docs.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"))
    dfreq = tf.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return dfreq.join(F.broadcast(n_docs), "field").select(
        "field",
        "term",
        "df",
        (F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def raw_weights(docs: DataFrame, hot_terms: int = DEFAULT_HOT_TERMS) -> DataFrame:
    """(id, field, term, raw) before normalisation.

    The pair total P is a one-row aggregate joined to the vocabulary on a constant
    key, so splitting hot from cold terms needs no extra job; the hot side holds at
    most ``hot_terms`` rows by construction, which makes its broadcast safe.
    """
    tf = materialize(term_frequencies(docs), "term_counts")
    idf = materialize(inverse_document_frequencies(docs, tf), "vocabulary")
    if row_count_at_most(idf, hot_terms) is not None:
        known = tf.join(F.broadcast(idf), ["field", "term"])
        return known.select("id", "field", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    idf = idf.withColumn("_one", F.lit(1))
    total = idf.agg(F.sum("df").alias("_pairs")).withColumn("_one", F.lit(1))
    ranked = idf.join(F.broadcast(total), "_one")
    is_hot = F.col("df") * F.lit(hot_terms) > F.col("_pairs")
    hot = ranked.filter(is_hot).select("field", "term", F.col("idf").alias("_hot_idf"))
    cold = ranked.filter(~is_hot).select("field", "term", F.col("idf").alias("_cold_idf"))
    marked = tf.join(F.broadcast(hot), ["field", "term"], "left")
    hot_rows = marked.filter(F.col("_hot_idf").isNotNull()).select(
        "id", "field", "term", (F.col("tf") * F.col("_hot_idf")).alias("raw")
    )
    cold_rows = marked.filter(F.col("_hot_idf").isNull()).join(cold, ["field", "term"]).select(
        "id", "field", "term", (F.col("tf") * F.col("_cold_idf")).alias("raw")
    )
    return hot_rows.unionByName(cold_rows)


def term_weights(docs: DataFrame, hot_terms: int = DEFAULT_HOT_TERMS) -> DataFrame:
    """(id, field, term, weight) with L2-normalised weights per (id, field)."""
    raw = raw_weights(docs, hot_terms)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("id", "field")))
    return raw.select("id", "field", "term", (F.col("raw") / norm).alias("weight"))


def weight_sums(docs: DataFrame, fields: list[str], hot_terms: int = DEFAULT_HOT_TERMS) -> DataFrame:
    """One row per document id with ``<field>_tf_idf_sum`` columns; ids without terms are absent.

    The sum of normalised weights equals sum(raw) / sqrt(sum(raw^2)), so the per-term
    weights are never materialised and one aggregate by id yields every field.
    """
    raw = raw_weights(docs, hot_terms)
    sums = []
    for f in fields:
        in_field = F.col("field") == F.lit(f)
        s1 = F.sum(F.when(in_field, F.col("raw")))
        s2 = F.sum(F.when(in_field, F.col("raw") * F.col("raw")))
        sums.append((s1 / F.sqrt(s2)).alias(f"{f}_tf_idf_sum"))
    return raw.groupBy("id").agg(*sums)
