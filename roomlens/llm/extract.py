"""Main text of web pages, by the text that gathers along each tag path.

A tag path is the list of tags (with their classes) from a page's root to a piece of
text, such as ``body/article/p``.  Paths of an article gather much text and much
punctuation in few pieces; menus, notices and forms gather many short pieces or links.
Each path's text length and punctuation per piece are smoothed along the page, fused
into one score and compared with the page's own mean deviation.  Elements named like a
menu, a sidebar or comments are left out, unless they hold nearly all of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.words import slices

# Elements whose content is never shown as text.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea".split())

# Elements that never hold a page's main text.
ASIDE = frozenset("nav header footer aside button menu dialog".split())

# What a head may hold; anything else ends it.
HEAD = frozenset("base link meta title style script noscript template".split())

# Words in a class, id or role that mostly name something other than main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related reply "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

# Those for readers' comments, which can be far longer than the text that they are about.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)

# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# What a new element ends when it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")
# Names of what is around a sidebar or the like, and of an article's own head.
_OWN_NAMES = re.compile(r"(?<![\w-])(?:(?:has|with|no|without)[-_][\w-]+|(?:article|content|entry|post|story)[-_]+header)(?![\w-])")
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


@dataclass
class Block:
    """A run of text between two block tags, on one tag path: pieces, whether linked, and the doubtful names around each."""

    path: str
    parts: list[tuple[str, bool, tuple[str, ...]]] = field(default_factory=list)


def blocks(page: str) -> list[tuple[str, str, int]]:
    """Path, text and number of linked characters of each block that may be main text, in page order."""
    stack: list[tuple[str, str, bool, tuple[str, ...]]] = []
    found, at = [Block("")], 0

    def add(piece: str) -> None:
        if stack and stack[-1][0] == "head" and piece.strip():
            stack.pop()
        if piece and not (stack and stack[-1][2]):
            found[-1].parts.append((piece, any(s[0] == "a" for s in stack), stack[-1][3] if stack else ()))

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in EMPTY and not (tag in ("svg", "math") and token["rest"].endswith("/")):
            if stack and stack[-1][0] == "head" and tag not in HEAD:
                stack.pop()
            if tag in BLOCKS:
                ended = ENDS.get(tag, ())
                if tag not in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    ended = ("p",)
                while stack and (stack[-1][0] in ended or (stack[-1][0] not in BLOCKS and any(s[0] in ended for s in stack))):
                    stack.pop()
            values = [value.strip("\"'").lower() for value in _NAME.findall(token["rest"])]
            name = tag + "".join(f".{w}" for w in sorted({w for value in values for w in _WORDS.findall(value)}))
            hidden, doubts = stack[-1][2:] if stack else (False, ())
            own_head = tag == "header" and any(s[0] in ("article", "main") for s in stack)
            if doubt := _doubt(tag, values):
                doubts += (doubt,)
            stack.append((tag, name, hidden or tag in HIDDEN or tag in ASIDE and not own_head, doubts))
        if tag in BLOCKS:
            found.append(Block("/".join(s[1] for s in stack if s[0] in BLOCKS)))
    add(page[at:])

    around, shown = _around_main_text(found), []
    for block in found:
        parts = [(piece, linked) for piece, linked, doubts in block.parts if around[: len(doubts)] == doubts]
        if text := _SPACE.sub(" ", html.unescape("".join(piece for piece, _ in parts))).strip():
            shown.append((block.path, text, min(sum(len(piece) for piece, linked in parts if linked), len(text))))
    return shown


def _doubt(tag: str, values: list[str]) -> str:
    """The words by which an element seems to hold something other than main text."""
    if tag in ("html", "body", "article", "main"):
        return ""
    words = {w for value in values for w in _WORDS.findall(_OWN_NAMES.sub(" ", value))} & ASIDE_NAMES
    return " ".join(sorted(words | {tag} & {"form"}))


def _around_main_text(found: list[Block]) -> tuple[str, ...]:
    """The doubtful names, from the outside in, of elements that hold 20 times as much plain text as there is around them."""
    plain, headed = Counter(), set()
    for block in found:
        for piece, linked, doubts in block.parts:
            plain[doubts] += 0 if linked else len(piece.strip())
            if "/h1" in block.path:
                headed.add(doubts)
    around: tuple[str, ...] = ()
    while True:
        depth, inside = len(around), Counter()
        for doubts, size in plain.items():
            if len(doubts) > depth and doubts[:depth] == around:
                inside[doubts[depth]] += size
        outside = sum(plain[around[:k]] for k in range(depth + 1))
        for name, size in inside.most_common(1):
            inner = (*around, name)
            comments = not COMMENT_NAMES.isdisjoint(name.split()) and not any(doubts[: depth + 1] == inner for doubts in headed)
            if size > 20 * max(outside, 10) and not (comments and outside):
                around = inner
        if len(around) == depth:
            return around


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks in order, one a line; empty if there is none.

    Inside a block, white space is one blank and character references are decoded.
    """
    found = blocks(page or "")
    if not found:
        return ""
    paths = sorted({path for path, _, _ in found})
    number = {path: i for i, path in enumerate(paths)}
    at = np.array([number[path] for path, _, _ in found])
    length = np.array([len(text) - linked for _, text, linked in found], float)
    marks = np.array([len(_PUNCTUATION.findall(text)) * (1 - linked / len(text)) for _, text, linked in found])
    pieces = np.bincount(at)
    fused = _smooth((np.bincount(at, length) / pieces)[at]) * _smooth((np.bincount(at, marks) / pieces)[at] + 0.1)
    level = np.sqrt(fused)
    top = {path.split("/h1")[0].rsplit("/", 1)[0] for path, _, _ in found if "/h1" in path}
    best = _root([path for (path, _, _), high in zip(found, level >= min(level.std(), level.max())) if high])
    own = {root for root in (best, *(t for t in top if _inside(best, t))) if root.rsplit("/", 1)[-1].split(".")[0] not in ("", "html", "body")}

    def belongs(path: str, text: str, linked: int, score: float) -> bool:
        headline = "/h1" in path and any(_inside(path, t) for t in top)
        if linked < len(text):
            return score >= level.std() or _inside(path, best) or headline
        return best in own and _inside(path, best) or headline and any(_inside(path, t) for t in own)

    return "\n".join(text for (path, text, linked), score in zip(found, level) if belongs(path, text, linked, score))


def _smooth(values: np.ndarray) -> np.ndarray:
    """Mean with the neighbours on both sides, weighted 1 : 2 : 1."""
    wide = np.pad(values, 1, mode="edge")
    return (wide[:-2] + 2 * wide[1:-1] + wide[2:]) / 4


def _root(paths: list[str]) -> str:
    """The deepest common parent of the given paths."""
    split = [path.split("/") for path in paths]
    common = []
    for level in zip(*split):
        if len(set(level)) > 1:
            break
        common.append(level[0])
    if common and all(len(s) == len(common) for s in split) and len(common) > 1:
        common.pop()
    return "/".join(common)


def _inside(path: str, root: str) -> bool:
    return path == root or path.startswith(root + "/")


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars``, its characters; columns of these names are replaced.

    The whole page counts.  Null and empty pages, and pages without main text, have an empty text.
    """
    page_column = "_" + max(pages.columns, key=len)  # longer than any column's name, so it is free

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, page_column):
                texts = [main_text(page) for page in part.column(page_column).to_pylist()]
                columns = {name: part.column(name) for name in part.schema.names if name != page_column}
                yield pa.record_batch(columns | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    kept = pages.withColumn(page_column, F.col(html)).drop("text", "n_chars")
    schema = kept.drop(page_column).withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return kept.mapInArrow(run, schema)
