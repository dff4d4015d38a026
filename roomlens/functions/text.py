"""Text expressions: lengths, word and sentence counts, readability and cleaning.

All of them are built-in Spark string and regular-expression functions, so they
run inside whole-stage code generation without leaving the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven prose fields of a listing, in report order.
PROSE_FIELDS = ("name", "summary", "space", "description", "notes", "transit", "host_about")

# Fields that get a sentence count (the name is taken as one sentence).
SENTENCE_FIELDS = ("summary", "space", "description", "notes", "transit", "host_about")

# Fields that get a readability index.
READABILITY_FIELDS = ("name", "summary", "space", "description")

# Output names of the length features; two are spelled irregularly on purpose.
LENGTH_NAMES = {
    "name": "length_of_listing_name",
    "summary": "length_of_summary",
    "space": "length_of_space",
    "description": "length_of_description",
    "notes": "length_of_note",
    "transit": "length_of_transit",
    "host_about": "length_of_host_about",
}

# Length caps: the capped value feeds readability, the text itself is not cut.
LENGTH_CAPS = {"name": 35, "space": 1000, "description": 1000}

WORD_PATTERN = r"\p{L}+"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A sentence ends after a non-blank, non-terminal character followed by terminal
# marks, optional closing quotes or brackets, and whitespace.
SENTENCE_END_PATTERN = "[^\\s.!?][.!?]+[\"'’”)\\]]*\\s+"
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"
# A text's pieces: its words and each character between them.
PIECE_PATTERN = rf"{WORD_CHAR_CLASS}+|(?s)."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(c: str | Column) -> Column:
    """Number of Unicode code points; null stays null."""
    return F.char_length(_col(c)).cast("bigint")


def capped(n: Column, cap: int | None) -> Column:
    """Caps a count; null stays null (unlike ``least``)."""
    if cap is None:
        return n
    return F.when(n > F.lit(cap), F.lit(cap).cast("bigint")).otherwise(n)


def word_count(c: str | Column) -> Column:
    """Maximal runs of Unicode letters."""
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN)).cast("bigint")


def strip_edges(c: str | Column) -> Column:
    """Removes leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def sentence_count(c: str | Column) -> Column:
    """0 for null or blank text, else 1 plus the sentence ends inside the trimmed text."""
    text = _col(c)
    return (
        F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit(0).cast("bigint"))
        .otherwise(F.lit(1) + F.regexp_count(strip_edges(text), F.lit(SENTENCE_END_PATTERN)))
        .cast("bigint")
    )


def readability(chars: Column, words: Column, sentences: Column) -> Column:
    """Automated Readability Index, null when any input is null or a divisor is 0."""
    ok = chars.isNotNull() & words.isNotNull() & sentences.isNotNull() & (words != 0) & (sentences != 0)
    c = chars.cast("double")
    w = words.cast("double")
    s = sentences.cast("double")
    return F.when(ok, F.lit(4.71) * c / w + F.lit(0.5) * w / s - F.lit(21.43))


def _trie_regex(words: list[str]) -> str:
    """A regular expression matching exactly ``words``, factored by common prefixes.

    At each position the engine then dispatches on one character instead of trying
    every word in turn.  An alternative that is a prefix of another comes after it
    (longer entries such as "it's" are tried before "it").
    """
    trie: dict = {}
    for w in words:
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def build(node: dict) -> str:
        branches = []
        for ch in sorted(k for k in node if k):
            branches.append(re.escape(ch) + build(node[ch]))
        ends_here = "" in node
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return f"(?:{body})?" if ends_here else body

    return build(trie)


def stop_word_pattern(words: Iterable[str]) -> str:
    """A regular expression deleting whole stop words (not inside a run of letters, digits or underscores)."""
    unique = sorted({w for w in words if w})
    if not unique:
        return ""
    return f"(?<!{WORD_CHAR_CLASS}){_trie_regex(unique)}(?!{WORD_CHAR_CLASS})"


def text_pieces(text: Column) -> Column:
    """A text's words and each character between them, in order."""
    return F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0)


def phrases(pieces: str, longest: int) -> Column:
    """All runs of up to ``longest`` pieces in a column of them, joined to text."""
    def run(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(pieces) - (size - 1))
        return F.when(F.size(pieces) >= size, F.transform(starts, lambda at: F.array_join(F.slice(pieces, at, size), "")))

    none = F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.array(none, *(F.coalesce(run(n), none) for n in range(1, longest + 1)))))


def any_word_pattern(words: Column) -> Column:
    """The pattern of ``stop_word_pattern`` for the array of words in each row."""
    longest_first = F.transform(F.array_sort(F.transform(words, lambda w: F.struct(-F.char_length(w), w.alias("word")))), lambda s: s["word"])
    quoted = F.transform(longest_first, lambda w: F.concat(F.lit("\\Q"), F.replace(w, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")))
    return F.concat(F.lit(f"(?<!{WORD_CHAR_CLASS})(?:"), F.array_join(quoted, "|"), F.lit(f")(?!{WORD_CHAR_CLASS})"))


def single_blanks(x: Column) -> Column:
    """One blank for each run of whitespace; blanks that stand alone are not touched."""
    return F.regexp_replace(x, r"[^\S ]\s*| \s+", " ")


def without_markup(c: str | Column) -> Column:
    """The steps of ``clean_text`` before stop words are dropped."""
    x = F.lower(_col(c))
    x = F.regexp_replace(x, r"(?s)<img src.*?>", "")
    x = F.regexp_replace(x, r"http\S+", "")
    x = F.regexp_replace(x, r"\[math\]", "")
    x = F.regexp_replace(x, r"(?s)<.*?>", " ")
    return single_blanks(x)


def clean_text(c: str | Column, stop_pattern: str | Column) -> Column:
    """Cleans one prose field in the fixed order the text scores expect.

    lower-case; drop '<img src' .. '>'; drop 'http' and the following non-blank run;
    drop '[math]'; replace any other tag with a space; collapse whitespace; drop
    stop words; drop ASCII punctuation; collapse whitespace again; drop digits.
    Nothing is trimmed, so edge and double spaces can remain.  ``stop_pattern`` is one
    pattern for all rows, or a column with each row's own (null: no stop words).
    """
    x = without_markup(c)
    if isinstance(stop_pattern, Column):
        x = F.when(stop_pattern.isNull(), x).otherwise(F.regexp_replace(x, stop_pattern, F.lit("")))
    elif stop_pattern:
        x = F.regexp_replace(x, stop_pattern, "")
    x = F.regexp_replace(x, r"\p{Punct}+", "")
    return F.regexp_replace(single_blanks(x), r"[0-9]+", "")


def whitespace_tokens(c: str | Column) -> Column:
    """Pieces of text between whitespace runs, empty pieces dropped; null gives null."""
    return F.array_remove(F.split(_col(c), r"\s+"), "")


def terms(c: str | Column) -> Column:
    """TF-IDF terms: maximal runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TERM_PATTERN), 0)
