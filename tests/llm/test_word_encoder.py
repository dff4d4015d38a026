"""Encoding by word against whole texts."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from roomlens.llm import packing
from roomlens.llm.queries import tokenizer_file

ODD = [
    "", "  ", "Hello, World!", "It's (really) \"so\"... isn't it?!", "<|endoftext|>, a<|endoftext|>b. x<|startoftext|>", "ΣΑΣ ΑΣ, σας",
    "é é, É! ñ-ñ _a_ __b 3.14, 555-1234", "'tis 'S 's' don't.' ''", "中文, 字。 ½² İstanbul", "a\tb\r\nc d e.", "thatwhre&&& $$$a*** %%%", "-<x>- |y|",
]


@pytest.mark.parametrize("limit", [packing._KNOWN_BYTES, 1000])
def test_ids_of_words_are_those_of_the_text(data_root, spark, monkeypatch, limit):
    monkeypatch.setattr(packing, "_KNOWN_BYTES", limit)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text").collect()
    texts = ODD + [r.text or "" for r in rows]
    encoder, library = packing.WordEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    found = [ids for start in range(0, len(texts), 100) for ids in encoder.encode(texts[start : start + 100])]
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, np.uint16).tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_new_words_are_learned_without_going_through_the_known_ones():
    encoder = packing.WordEncoder(tokenizer_file())
    encoder._known = dict.fromkeys(map(str, range(2_000_000)), b"")

    def seconds(run) -> float:
        start = time.perf_counter()
        run()
        return time.perf_counter() - start

    through_all = min(seconds(lambda: set().difference_update(encoder._known)) for _ in range(5))
    assert min(seconds(lambda: encoder.encode([f"word{k}, another"])) for k in range(5)) < through_all / 2


def test_a_word_is_learned_once_whatever_its_capitals_and_marks():
    encoder = packing.WordEncoder(tokenizer_file())
    encoder.encode(["Harbour harbour, (HARBOUR)\n\"harbour\"...", "harbour... été, été"])
    assert set(encoder._known) == {"harbour", ",", "(", ")", '"', '"...', "...", "été"}


def test_ids_of_letters_beside_marks_are_those_of_the_text():
    encoder, library = packing.WordEncoder(tokenizer_file()), Tokenizer.from_str(tokenizer_file())
    texts = [form.format(chr(code)) for code in range(0x800) for form in ("{}", "A{}.", "#{}#", "<{}>B", "e{}\u0323,")]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.uint16).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_texts_without_words_have_no_ids():
    encoder = packing.WordEncoder(tokenizer_file())
    assert [encoder.encode(texts) for texts in ([], [""], [" ", "\n", ""])] == [[], [b""], [b""] * 3]
