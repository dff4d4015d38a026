"""Replaces personal data and secrets in texts by made-up values of the same form.

A value's surrogate is a keyed one-to-one mapping of its characters: digits become
digits, letters become letters of the same script and case, vowels stay vowels, marks
stay in place.  The same value has the same surrogate in every document, different
values have different ones, and none keeps its own: the mapping sees to that by itself,
whatever else the documents hold.  Given names map to names of the same gender and script.

A full name is found by a title or a known given name before it.  Its words are then
replaced wherever else the same text has them.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.words import slices

# Common given names by script and gender, to recognise names and to choose others.
GIVEN_NAMES = {
    "latin female": (
        "Anna Barbara Clara Elena Elizabeth Emily Emma Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie "
        "Mary Nancy Nina Olga Patricia Paula Rosa Sandra Sara Sarah Sofia Susan Vera"
    ).split(),
    "latin male": (
        "Adam Andrew Anthony Bruno Charles Daniel David Emil Felix George Hugo Ivan James John Jonas Joseph Karl Kevin Leo Lucas "
        "Marco Matthew Michael Oscar Paul Peter Richard Robert Simon Steven Thomas Victor William"
    ).split(),
    "cyrillic female": "Анна Вера Дарья Елена Инна Ирина Мария Нина Ольга Софья".split(),
    "cyrillic male": "Антон Борис Виктор Иван Игорь Лев Максим Олег Павел Юрий".split(),
}

# Titles before a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split()

# Letters that map among themselves.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]


def _symbols(alphabets: list[str]) -> dict[str, tuple[str, int, bool]]:
    """Alphabet, place and whether it is a capital, of each letter that has others to change with."""
    lower = {letter: (alphabet, place, False) for alphabet in alphabets if len(alphabet) > 1 for place, letter in enumerate(alphabet)}
    return {letter.upper(): (alphabet, place, True) for letter, (alphabet, place, _) in lower.items() if _has_capital(letter)} | lower


def _has_capital(letter: str) -> bool:
    capital = letter.upper()
    return len(capital) == 1 and capital != letter and capital.lower() == letter


def _other_alphabets() -> list[str]:
    """Digits and letters of all other scripts, in groups that lie close together in Unicode."""
    groups, known = defaultdict(str), set("".join(ALPHABETS))
    for letter in map(chr, range(128, 0x32000)):
        if letter.isdecimal():
            groups["digits", ord(letter) - unicodedata.decimal(letter)] += letter
        elif letter.isalpha() and letter == letter.lower() and letter not in known:
            groups[_has_capital(letter), ord(letter) // 128] += letter
    return list(groups.values())


_SYMBOLS = _symbols(ALPHABETS)
_ALL_SYMBOLS = _symbols(ALPHABETS + _other_alphabets())
_HEX_SYMBOLS = {False: _symbols(["0123456789abcdef"]), True: _symbols(["0123456789ABCDEF"])}
_HEX = re.compile(r"""["']?(?:[0-9a-f]+|[0-9A-F]+)["']?""")
_WORD = r"[^\W\d_][^\W\d_'’-]+"
# Lines to fill in, rules of dashes and sentences in scripts without blanks are no secrets: those hold eight letters or digits of ALPHABETS.
_LETTERS = "".join(_SYMBOLS)
_SECRET = rf"(?=[\"']?(?:(?:[^\W{_LETTERS}]|[/+-])*[{_LETTERS}]){{8}})[\"']?[\w/+-]{{16,}}[\"']?"
_FORMS = re.compile(
    "|".join(
        (
            r"(?P<email>(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)",
            rf"(?P<secret>(?<=[=:] ){_SECRET}|(?<=[=:]){_SECRET}"
            r"|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_\w{20,}|\bsk[-_][\w-]{16,}|\bxox[abps]-[\w-]{10,})",
            r"(?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))",
            r"(?P<account>\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b)",
            r"(?P<card>(?<![\w.])\d{4}([ -]?)\d{4}\6\d{4}\6\d{1,7}(?!\w))",
            r"(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
            r"|(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))",
        )
    ).replace(r"\6", r"(?P=gap)").replace("([ -]?)", "(?P<gap>[ -]?)")
)
_DIGIT = re.compile(r"\d")
_SIGNS = ("@", "=", ":", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "sk-", "sk_", "xox", "AKIA", "ASIA")


@dataclass(frozen=True)
class Surrogates:
    """Chooses surrogates under a secret key; ``given_names`` has lists of names that stand for each other."""

    key: str
    given_names: Mapping[str, list[str]] = field(default_factory=lambda: GIVEN_NAMES, hash=False)

    @cached_property
    def _groups(self) -> dict[str, list[str]]:
        """The list of each given name.  A name in several lists belongs to the first; lists of one name have nothing to change."""
        groups: dict[str, list[str]] = {}
        for names in self.given_names.values():
            own = [name for name in dict.fromkeys(names) if name not in groups]
            groups |= dict.fromkeys(own, own) if len(own) > 1 else {}
        return groups

    @cached_property
    def _full_name(self) -> re.Pattern:
        """A title or given name and up to two more words, found quickly by their first letters."""
        initials = re.escape("".join(sorted({word[0] for word in (*TITLES, *self._groups)})))
        known = "|".join(map(re.escape, self._groups)) or "(?!)"
        return re.compile(rf"\b(?=[{initials}])(?:(?:{'|'.join(TITLES)})\b\.?[ ]{_WORD}(?:[ ]{_WORD})?|(?:{known})[ ]{_WORD})")

    def _find(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of all that is to be replaced, in order; the words of full names wherever they stand."""
        found = []
        if _DIGIT.search(text) or any(sign in text for sign in _SIGNS):
            found += [(*m.span(), next(k for k, v in m.groupdict().items() if v is not None and k != "gap")) for m in _FORMS.finditer(text)]
        if words := {word for name in self._full_name.findall(text) for word in _capitalised(name) if word.rstrip(".") not in TITLES}:
            any_word = "|".join(sorted(map(re.escape, words), key=len, reverse=True))
            found += [(*m.span(), "name") for m in re.finditer(rf"(?<![\w@.-])(?:{any_word})(?![\w@])", text)]
        return sorted(found, key=lambda f: (f[0], -f[1]))

    def replace(self, text: str) -> tuple[str, list[tuple[str, str, str, int]]]:
        """The text with surrogates, and each found (kind, value, surrogate, position in the new text) in order."""
        found, parts, end, size = [], [], 0, 0
        for start, stop, kind in self._find(text):
            value = text[start:stop]
            if start < end or (surrogate := self.of(kind, value)) == value:
                continue
            size += start - end
            parts += [text[end:start], surrogate]
            found.append((kind, value, surrogate, size))
            size, end = size + len(surrogate), stop
        return "".join([*parts, text[end:]]), found

    def of(self, kind: str, value: str) -> str:
        if kind == "name":
            return " ".join(self._name(word) for word in value.split(" "))
        if kind == "address" and value.isascii():
            parts = value.split(".")
            padded = [len(part) == 2 and part[0] == "0" for part in parts]
            numbers = self._permute(kind, [int(part) for part in parts], [10 if zero else 256 for zero in padded])
            return ".".join("0" * zero + str(number) for zero, number in zip(padded, numbers))
        if kind == "card":
            body = self._letters(kind, value[:-1])
            digits = _ALL_SYMBOLS[value[-1]][0]
            return body + digits[(_luhn(value) - _luhn(body + "0")) % 10]
        if kind == "phone" and (country := re.match(r"\+\d{1,3}(?=\D)", value)):
            return country[0] + self._letters(kind, value[country.end() :])
        return self._letters(kind, value)

    def _name(self, word: str) -> str:
        if word.rstrip(".") in TITLES:
            return word
        if names := self._groups.get(word):
            return names[self._permute("given name", [names.index(word)], [len(names)])[0]]
        word = self._letters("name", word)
        while word in self._groups or word in TITLES:  # those are surrogates of each other, or stay
            word = self._letters("name", word)
        return word

    def _letters(self, kind: str, value: str) -> str:
        known = _ALL_SYMBOLS
        if kind == "secret":
            known = _HEX_SYMBOLS[value.isupper()] if _HEX.fullmatch(value) else _SYMBOLS
        symbols = [(i, *known[c]) for i, c in enumerate(value) if c in known]
        places = self._permute(kind, [s[2] for s in symbols], [len(s[1]) for s in symbols])
        out = list(value)
        for (i, alphabet, _, upper), place in zip(symbols, places):
            out[i] = alphabet[place].upper() if upper else alphabet[place]
        return "".join(out)

    def _permute(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """A keyed one-to-one map of number lists with the given bounds that leaves no list as it is.

        The numbers are mixed, the first one is moved on, and the mixing is undone: what
        differs when mixed differs afterwards too.
        """
        if not values:
            return []
        turns = range(8 if len(values) > 1 else 0)
        mixed = self._mix(kind, values, sizes, turns, 1)
        step = int.from_bytes(_digest(self.key, f"{kind}|{sizes}".encode())[:8], "little")
        mixed[0] = (mixed[0] + 1 + step % (sizes[0] - 1)) % sizes[0]
        return self._mix(kind, mixed, sizes, reversed(turns), -1)

    def _mix(self, kind: str, values: list[int], sizes: list[int], turns: Iterable[int], sign: int) -> list[int]:
        """Shifts alternate halves by the other's hash, or back with ``sign`` -1 and the turns reversed."""
        values, half = list(values), len(values) // 2
        for turn in turns:
            low, high = (0, half) if turn % 2 else (half, len(values))
            rest = values[high:] if turn % 2 else values[:low]
            stream = hashlib.shake_128(_digest(self.key, f"{kind}|{turn}|{sizes}|{rest}".encode())).digest(4 * (high - low))
            for k in range(low, high):
                shift = int.from_bytes(stream[4 * (k - low) : 4 * (k - low) + 4], "little")
                values[k] = (values[k] + sign * shift) % sizes[k]
        return values


def _capitalised(name: str) -> list[str]:
    """The words of a name up to the first that starts small; none if only a title or one given name is left."""
    words = name.split(" ")
    small = next((i for i, word in enumerate(words) if word[:1].islower()), len(words))
    return words[:small] if small > 1 or len(words) == 1 else []


def _digest(key: str, message: bytes) -> bytes:
    return hmac.digest(key.encode(), message, "sha256")


@lru_cache(maxsize=1024)
def _luhn(number: str) -> int:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", given_names: Mapping[str, list[str]] = GIVEN_NAMES) -> DataFrame:
    """``docs`` with surrogates in the text column, and a column ``replaced`` of what was found where.

    ``replaced`` lists kind, surrogate and its character position in the new text, never
    the value itself.  Texts without findings stay as they are, null texts stay null and
    list nothing.  Other columns are kept; one named ``replaced`` is overwritten.

    Names without a title are found by their given name: pass lists of those that your texts
    hold, one for each gender and script, as ``given_names``.
    """
    chosen = Surrogates(key, given_names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts, lists = [], []
                for value in part.column(text).to_pylist():
                    new, found = chosen.replace(value) if value else (value, [])
                    texts.append(new)
                    lists.append([{"kind": kind, "surrogate": surrogate, "position": at} for kind, _, surrogate, at in found])
                columns = {name: part.column(name) for name in part.schema.names if name != "replaced"}
                columns |= {text: pa.array(texts, pa.string()), "replaced": pa.array(lists, _PLACES)}
                yield pa.record_batch(columns)

    kept = docs.drop("replaced")
    schema = kept.withColumn("replaced", F.lit(None).cast("array<struct<kind: string, surrogate: string, position: int>>")).schema
    return kept.mapInArrow(run, schema)


_PLACES = pa.list_(pa.struct([("kind", pa.string()), ("surrogate", pa.string()), ("position", pa.int32())]))
