"""Plain-Python statements of the text rules, used to check the Spark jobs row by row.

They are written straight from the rules (one document at a time, no Spark), so
they share no code with the library.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import regex

PUNCT = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
NEGATORS = {"no", "not", "never"}
WORD_CHAR = regex.compile(r"[\p{L}\p{N}_]")
TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")


def remove_stop_words(text: str, stop: set[str]) -> str:
    longest = max((len(w) for w in stop), default=0)
    out = []
    i = 0
    while i < len(text):
        hit = None
        if i == 0 or not WORD_CHAR.match(text[i - 1]):
            for size in range(min(longest, len(text) - i), 0, -1):
                cand = text[i:i + size]
                if cand in stop and (i + size == len(text) or not WORD_CHAR.match(text[i + size])):
                    hit = size
                    break
        if hit:
            i += hit
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def clean(text: str | None, stop: set[str]) -> str | None:
    if text is None:
        return None
    x = text.lower()
    x = re.sub(r"<img src.*?>", "", x, flags=re.S)
    x = re.sub(r"http[^ \t\n\x0b\f\r]+", "", x)
    x = x.replace("[math]", "")
    x = re.sub(r"<.*?>", " ", x, flags=re.S)
    x = re.sub(r"[ \t\n\x0b\f\r]+", " ", x)
    x = remove_stop_words(x, stop)
    x = "".join(ch for ch in x if ch not in PUNCT)
    x = re.sub(r"[ \t\n\x0b\f\r]+", " ", x)
    x = re.sub(r"[0-9]", "", x)
    return x


def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", text) if t]


def lexicon_entries(rows) -> dict:
    by_word = defaultdict(list)
    for r in rows:
        if r["word"] is not None and r["polarity"] is not None:
            by_word[r["word"]].append(r)

    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None

    return {
        w: {
            "p": mean([r["polarity"] for r in rs]),
            "s": mean([r["subjectivity"] for r in rs]),
            "i": mean([r["intensity"] for r in rs]),
            "mod": any(bool(r["is_modifier"]) for r in rs),
        }
        for w, rs in by_word.items()
    }


def sentiment(toks: list[str], lex: dict) -> tuple[float, float]:
    pols, subs = [], []
    for i, t in enumerate(toks):
        e = lex.get(t)
        if e is None or e["mod"]:
            continue
        prev = toks[i - 1] if i >= 1 else None
        pe = lex.get(prev) if prev is not None else None
        modified = pe is not None and pe["mod"]
        p, s = e["p"], e["s"]
        if modified:
            p = None if p is None or pe["i"] is None else max(-1.0, min(1.0, p * pe["i"]))
            s = None if s is None or pe["i"] is None else max(0.0, min(1.0, s * pe["i"]))
        before = toks[i - 2] if modified and i >= 2 else None
        if prev in NEGATORS or (modified and before in NEGATORS):
            p = None if p is None else p * -0.5
        pols.append(p)
        subs.append(s)

    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else 0.0

    return mean(pols), mean(subs)


def tfidf_sums(docs: dict) -> dict:
    """docs: id -> cleaned text or None; returns id -> sum of normalised weights."""
    counts = {i: Counter(TERM.findall(t or "")) for i, t in docs.items()}
    n = len(docs)
    df = Counter()
    for c in counts.values():
        df.update(c.keys())
    out = {}
    for i, c in counts.items():
        raw = {t: tf * (math.log((1 + n) / (1 + df[t])) + 1) for t, tf in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[i] = sum(v / norm for v in raw.values()) if norm else 0.0
    return out
