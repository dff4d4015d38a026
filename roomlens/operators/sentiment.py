"""Lexicon sentiment of whitespace-tokenised text.

The lexicon is reduced to one entry per word (means over the word's rows with a
polarity).  The lexicon, once proven small, is broadcast to find the matches among the
exploded tokens and the modifiers before them.  Only a match reads its two
predecessors from the token array, inside the same generated code, so no token
is shuffled; the matches, few and partially aggregated, are shuffled to average
them per listing.

Scoring rules, per token position i of a field:

* a token matches when its word is in the lexicon and is not a modifier;
* a match right after a modifier token has its polarity and subjectivity
  multiplied by the modifier's intensity, then clamped to -1..1 and 0..1;
* if the token before the match (or before its modifier) is a negator, the
  polarity is multiplied by -0.5;
* the field's scores are the means over its matches, and 0 without matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.operators.bounded import local_copy
from roomlens.operators.joins import salted_join

NEGATORS = ("no", "not", "never")
MAX_LEXICON_WORDS = 1_000_000


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One row per word: mean scores over its rows with non-null polarity."""
    scored = lexicon.filter(F.col("word").isNotNull() & F.col("polarity").isNotNull())
    return scored.groupBy("word").agg(
        F.avg("polarity").alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"),
        F.avg("intensity").alias("intensity"),
        F.coalesce(F.bool_or("is_modifier"), F.lit(False)).alias("is_modifier"),
    )


def bounded_lexicon(lexicon: DataFrame, max_words: int = MAX_LEXICON_WORDS) -> tuple[DataFrame, bool]:
    """The reduced lexicon, as a local copy when proven within its bound (then safe to broadcast)."""
    entries = lexicon_entries(lexicon)
    local = local_copy(entries, max_words)
    return (local, True) if local is not None else (entries, False)


def token_rows(docs: DataFrame) -> DataFrame:
    """(id, field, tok, prev, prev2) for every token of (id, field, tokens) rows.

    The predecessors come from the token array shifted by one and two places and
    zipped with it, so each exploded row carries three strings, not the array.
    """
    tokens = F.col("tokens")
    n = F.size(tokens)
    none = F.array(F.lit(None).cast("string"))
    prev = F.concat(none, F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(none, none, F.slice(tokens, 1, F.greatest(n - 2, F.lit(0))))
    zipped = F.arrays_zip(tokens.alias("tok"), prev.alias("prev"), prev2.alias("prev2"))
    return docs.select("id", "field", F.inline(zipped))


def _clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamps to [lo, hi]; null stays null (``greatest`` alone would turn it into ``lo``)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def sentiment_scores(docs: DataFrame, lexicon: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(id, <field>_polarity, <field>_subjectivity) for ids with at least one match.

    ``docs`` holds (id, field, tokens).  Ids without matches are absent (and a field
    without matches is null); callers left-join and default to 0.
    """
    entries, small = bounded_lexicon(lexicon)
    words = entries.filter(~F.col("is_modifier")).select(
        F.col("word").alias("tok"), F.col("polarity").alias("_p"), F.col("subjectivity").alias("_s")
    )
    modifiers = entries.filter(F.col("is_modifier")).select(
        F.col("word").alias("prev"), F.col("intensity").alias("_intensity"), F.lit(True).alias("_is_mod")
    )
    if small:
        found = docs.select("id", "field", "tokens", F.posexplode("tokens").alias("at", "tok")).join(F.broadcast(words), "tok")
        before = [F.get("tokens", F.col("at") - k).alias(name) for k, name in ((1, "prev"), (2, "prev2"))]
        matches = found.select("id", "field", "_p", "_s", *before).join(F.broadcast(modifiers), "prev", "left")
    else:
        rows = token_rows(docs)
        # a very common word must not land in one task: spread each word over salts
        salt = F.xxhash64("id", "field", "tok", "prev", "prev2")
        matches = salted_join(rows, words, ["tok"], "inner", salt_source=salt)
        matches = salted_join(matches, modifiers, ["prev"], "left", salt_source=F.xxhash64("id", "field", "tok", "prev"))

    modified = F.coalesce(F.col("_is_mod"), F.lit(False))
    negated = F.coalesce(F.col("prev").isin(*NEGATORS), F.lit(False)) | (
        modified & F.coalesce(F.col("prev2").isin(*NEGATORS), F.lit(False))
    )
    pol = F.when(modified, _clamp(F.col("_p") * F.col("_intensity"), -1.0, 1.0)).otherwise(F.col("_p"))
    subj = F.when(modified, _clamp(F.col("_s") * F.col("_intensity"), 0.0, 1.0)).otherwise(F.col("_s"))
    pol = F.when(negated, pol * F.lit(-0.5)).otherwise(pol)
    scored = matches.select("id", "field", pol.alias("_pol"), subj.alias("_subj"))
    aggs = []
    for f in fields:
        in_field = F.col("field") == F.lit(f)
        aggs.append(F.avg(F.when(in_field, F.col("_pol"))).alias(f"{f}_polarity"))
        aggs.append(F.avg(F.when(in_field, F.col("_subj"))).alias(f"{f}_subjectivity"))
    return scored.groupBy("id").agg(*aggs)
