"""Byte-pair encoding against the tokenizers library, and back to the text."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from roomlens.llm import byte_pairs
from roomlens.llm.automaton import TokenAutomaton
from roomlens.llm.byte_pairs import decode_ids, encode_texts


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def merged_by_rank(word: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    """Applies every merge in turn, from left to right."""
    tokens = list(word)
    for left, right, merged in merges:
        at = 0
        while at < len(tokens) - 1:
            if tokens[at] == left and tokens[at + 1] == right:
                tokens[at : at + 2] = [merged]
            at += 1
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_automaton_spells_what_the_merges_leave(seed):
    """Random merges over three letters, repeated letters and unreachable merges among them."""
    draw = np.random.default_rng(seed)
    labels, merges = [bytes([b]) for b in range(3)], []
    while len(merges) < 25:
        left, right = draw.integers(0, len(labels), 2).tolist()
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    automaton = TokenAutomaton(labels, merges)
    words = [bytes(draw.integers(0, 3, size).tolist()) for size in range(40) for _ in range(5)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in automaton.encode(words)]
    assert found == [merged_by_rank(word, merges) for word in words]


ODD = [
    None, "", " ", "  two  blanks ", "a\n\n b\t\tc  \n", "don't we'll I'M", "<|endoftext|>", "x<|endoftext|> y<|endoftext",
    "é è ñ 中文字符 русский 🙂🙂  x y", "١٢٣ ²³ 12345678901234567890", "\x00\x1c\x85", "a" * 5000, "-" * 777, "ab " * 3000,
]


def test_ids_equal_the_library_and_spell_the_text(spark, tokenizer):
    rows = [(k, text, "kept") for k, text in enumerate(ODD + ODD[:3])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    encoded = encode_texts(docs, tokenizer)
    assert sorted(encoded.columns) == ["doc_id", "ids", "text"]
    library = Tokenizer.from_str(tokenizer)
    decoded = {r.doc_id: r for r in decode_ids(encoded.withColumnRenamed("text", "source"), tokenizer).collect()}
    for id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(decoded[id].ids, "<u4").tolist() == ids
        assert decoded[id].text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_documents(spark, data_root, tokenizer):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    library = Tokenizer.from_str(tokenizer)
    for row in encode_texts(docs, tokenizer).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids


def test_long_texts_are_cut_between_words(tokenizer, monkeypatch):
    text = "It's   5 o'clock, they say: \n\n wait  for it ... " * 50
    whole = byte_pairs.BytePairs(tokenizer).encode([text])
    monkeypatch.setattr(byte_pairs, "_SECTION", 17)
    monkeypatch.setattr(byte_pairs, "_KNOWN_BYTES", 100)
    assert byte_pairs.BytePairs(tokenizer).encode([text]) == whole


def test_empty_table_and_broken_ids(spark, tokenizer):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert decode_ids(encode_texts(empty, tokenizer), tokenizer).count() == 0
    euro = byte_pairs.byte_pairs(tokenizer).encode(["𓀀"])[0]
    ids = spark.createDataFrame([(1, None), (2, bytearray(b"\xff\xff\xff\x7f")), (3, bytearray(euro[:4]))], "id int, ids binary")
    assert [r.text for r in decode_ids(ids, tokenizer).orderBy("id").collect()] == ["", "", "�"]


def test_merges_that_cannot_be_compiled():
    with pytest.raises(ValueError):
        TokenAutomaton([b"a", b"b", b"ab"], [(0, 1, 2), (0, 1, 2)])
