"""Operators on documents, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomlens.llm import language_model, packing, quality, segmentation
from roomlens.llm.language_model import cross_entropy_difference
from roomlens.llm.minhash import Similarity, near_duplicates
from roomlens.llm.packing import pack_documents
from roomlens.llm.quality import fit_grades, grade_texts
from roomlens.llm.queries import tokenizer_file
from roomlens.llm.segmentation import Segmenter, segment
from roomlens.llm.sharding import kd_shards
from roomlens.llm.surrogates import Surrogates, replace_personal_data

SCHEMA = "doc_id long, text string, label string, id string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: copies, near copies, odd white space, null, empty and long ones."""
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(words(2, 200)), None, "", " \n", "a b", "A\tb", "a b c", "x" * 70_000, " ".join(words(3, 9000))]
    rows = [(i, text, None, "clash") for i, text in enumerate(texts)] + [(3, texts[3], "again", None), (None, texts[0], None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates(docs):
    found = near_duplicates(docs, Similarity(words=5, threshold=0.85)).collect()
    assert len(found) == 14
    groups = {row.doc_id: (row.component_id, row.kept) for row in found}
    assert groups == {
        None: (None, True), 0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (5, True), 6: (6, True),
        7: (7, True), 8: (7, False), 9: (9, True), 10: (10, True), 11: (11, True),
    }
    assert {row.doc_id: row.n_shingles for row in found}[4] == 0


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(4), []
    for group in range(12):
        base = words(group + 50, 150)
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(150)] = "new%d" % draw.randrange(10**6)
            texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(146)} for t in texts]
    label = list(range(len(texts)))
    for _ in range(12):
        for a in range(len(texts)):
            for b in range(len(texts)):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates(rows, Similarity(words=5, threshold=0.85)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_packed_pieces_hold_each_token_once(docs):
    content = tokenizer_file()
    tokenizer = Tokenizer.from_str(content)
    pieces = [r for r in pack_documents(docs, content, length=512).collect() if r.doc_id not in (3, None)]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for id in set(texts) - {3, None}:
        own = sorted((r for r in pieces if r.doc_id == id), key=lambda r: r.start)
        ids = np.array(tokenizer.encode(texts[id], add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert b"".join(r.ids for r in own) == ids
        assert all(r.offset + r.length <= 512 and r.doc_tokens == len(ids) // 4 for r in own)


def test_sequences_are_gapless(docs):
    rows = pack_documents(docs, tokenizer_file(), length=512).select("sequence_id", "offset", "length").collect()
    at = 0
    for sequence, offset, length in sorted(rows):
        assert (sequence, offset) == divmod(at, 512)
        at += length


def test_surrogates_keep_form_and_identity():
    chosen = Surrogates("key")
    text = "Mr. Paul Smith (paul@mail.example) at 10.1.2.3; again PAUL@mail.example, card 4111 1111 1111 1111"  # made up
    new, found = chosen.replace(text)
    values = {value: surrogate for _, value, surrogate, _ in found}
    assert values["paul@mail.example"].lower() == values["PAUL@mail.example"].lower() != "paul@mail.example"
    assert not any(value in new for value in values)
    assert new.startswith("Mr. ") and chosen.replace(text)[0] == new
    for total in (10_000,):
        assert len({chosen.of("phone", f"{n:04d}") for n in range(total)}) == total


def test_names_are_replaced_wherever_a_text_has_them():
    chosen = Surrogates("key")
    text = "Mr. Paul Smith called John Brown. Later Smith left, and Simon says Brown and Paul stayed; smithy."  # made up
    new, found = chosen.replace(text)
    paul, smith, john, brown = (chosen.of("name", word) for word in ("Paul", "Smith", "John", "Brown"))
    assert new == f"Mr. {paul} {smith} called {john} {brown}. Later {smith} left, and Simon says {brown} and {paul} stayed; smithy."
    assert all(new[at : at + len(surrogate)] == surrogate for _, _, surrogate, at in found)
    assert Surrogates("key", {"any": ["Zoe", "Ada"]}).replace("Zoe Field, Paul Field")[0].startswith("Ada ")


def test_lines_without_letters_are_no_secrets(spark):
    # Made up for the test: a form, a table rule, a long sentence, and values in which Latin letters are rare.
    stay = ["Name: ____________________", "|:----------------|", "注意:" + "这是一个没有标点的很长的句子" * 2, "_@_._"]
    change = ["张伟@例子.中国", "10.0.0.1 or 10.0.0.01", "token: ________abcd1234EFGH", "+49 12 34", "+٤٩ ١٧٠ ١٢٣٤٥٦"]
    rows = spark.createDataFrame(list(enumerate(stay + change)), "doc_id int, text string")
    new = {r.doc_id: r for r in replace_personal_data(rows, "key").collect()}
    assert [new[i].text for i in range(len(stay))] == stay
    assert all(new[i].text != text and new[i].replaced for i, text in enumerate(change, len(stay)))


def test_surrogates_differ_from_all_values_and_each_other():
    chosen = Surrogates("key")
    letters = "aeioubcdfghjklmnpqrstvwxyz"
    for kind, values in {
        "phone": [f"+49 {n:04d}" for n in range(10_000)],
        "name": [a.upper() + b + c for a in letters for b in letters for c in letters if a + b + c != "mrs"],
        "address": [f"{a}.0.0.{b}" for a in range(100) for b in ("1", "01", "10", "2", "02")],
        "card": [f"4111 1111 1111 {n:04d}" for n in range(10_000)],
    }.items():
        new = [chosen.of(kind, value) for value in values]
        assert len(set(new)) == len(values) and not any(a == b for a, b in zip(values, new))


def test_texts_without_personal_data_stay(docs):
    new = replace_personal_data(docs, "key")
    assert new.columns == [*docs.columns, "replaced"]
    assert sorted(new.select("doc_id", "text").collect(), key=str) == sorted(docs.select("doc_id", "text").collect(), key=str)


def test_grades_on_held_out_texts(spark):
    def text(i):
        return " ".join(words(i, 30) + (["awful"] if i % 3 == 0 else []) + (["poor"] * 3 if i % 3 < 2 else []))

    rows = spark.createDataFrame([(i, text(i), i % 3) for i in range(900)], "doc_id long, text string, grade int")
    model = fit_grades(rows, rows.where("doc_id < 600"), levels=3)
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = grade_texts(rows.where("doc_id >= 600"), model).collect()
    right = sum(round(r.expected_grade) == r.grade for r in graded)
    assert right >= 0.95 * len(graded)


def test_grades_without_ratings(docs):
    model = fit_grades(docs, docs.limit(0).withColumn("grade", F.lit(1)), levels=3)
    assert {round(r.expected_grade, 6) for r in grade_texts(docs, model).collect()} == {1.0}


def test_language_model_prefers_the_target(docs, spark):
    rows = [(i, " ".join(random.Random(i).choices(words(i % 2, 20), k=60)), None, None) for i in range(40)] + [(99, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    scores = {r.doc_id: r.score for r in cross_entropy_difference(table, table.where("doc_id % 2 = 0 AND doc_id < 20")).collect()}
    assert scores.pop(99) is None
    assert max(s for i, s in scores.items() if i % 2 == 0) < min(s for i, s in scores.items() if i % 2)


def test_texts_of_one_kind_score_alike_in_and_out_of_the_target(spark):
    usual = words(7, 300)
    rows = [(i, " ".join(random.Random(i).choices(usual, k=80))) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = cross_entropy_difference(table, table.where("doc_id < 300")).toPandas()
    inside, outside = found[found.doc_id < 300].score, found[found.doc_id >= 300].score
    assert abs(inside.mean() - outside.mean()) < 0.2 * outside.std()


def test_scores_match_a_plain_model(docs, spark):
    table = docs.union(spark.createDataFrame([(100 + i, " ".join(random.Random(i).choices(words(1, 40), k=50)), None, None) for i in range(30)], SCHEMA))
    table = table.where("doc_id IS NOT NULL")
    rows = [(r.doc_id, re.findall("[a-z]+", (r.text or "").lower()), r.half) for r in table.withColumn("half", F.xxhash64(F.coalesce("text", F.lit(""))) % 2 == 0).collect()]
    counts = {(half, target): Counter() for half in (True, False) for target in (True, False)}
    for id, text, half in rows:
        for target in {False, id % 3 == 0}:
            counts[half, target].update([*text, *zip(["<start>", *text], text), *["<start>", *["<any>"] * len(text)][: len(text) + 1 if text else 0]])
    due = []
    for id, text, half in rows:
        wanted, usual, total = counts[not half, True], counts[not half, False], 0.0
        size, scale = usual["<any>"], wanted["<any>"] / usual["<any>"]
        for before, word in zip(["<start>", *text], text):
            if usual[word]:
                share = (wanted[word] + 1000 * usual[word] / size) / (wanted["<any>"] + 1000)
                chance = (wanted[before, word] + 50 * share) / (wanted[before] + 50)
                total += math.log((scale * usual[before, word] + 50 * usual[word] / size) / (scale * usual[before] + 50) / chance)
        due.append((id, len(text), round(total / len(text), 6) if text else None))
    found = cross_entropy_difference(table, table.where("doc_id % 3 = 0")).collect()
    assert sorted(((r.doc_id, r.n_words, None if r.score is None else round(r.score, 6)) for r in found), key=str) == sorted(due, key=str)


def test_shards_are_even_and_gapless(spark):
    table = spark.range(5000).selectExpr("id", "id % 50 + 1 AS size", "CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS text", "'x' AS shard", "'kept' AS _part", "id AS row")
    found = kd_shards(table, "size", [F.col("size"), F.col("id") % 11, F.lit(None)], group="text", id="id", shards=6).toPandas()
    assert set(found._part) == {"kept"} and (found.row == found.id).all()
    weights = found.groupby("shard")["size"].sum()
    assert len(found) == 5000 and len(weights) == 6 and weights.max() - weights.min() <= 0.03 * weights.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_segmentations_come_in_order_and_decode(piece_model):
    segmenter = Segmenter(piece_model)
    for text in ("", " ", "one two  three", "né ▁ 漢字\n\x00", "x" * 5000 + " " * 50):
        found = segmenter.encode(text)
        assert [segmenter.decode(ids) for _, ids in found] == [text] * len(found)
        assert [s for s, _ in found] == sorted((s for s, _ in found), reverse=True)
        assert len({zlib.crc32(ids) for _, ids in found}) == len(found)


@pytest.mark.parametrize("text", ["a", "  a", "if x:\n    ", "x    = 1", "a  b  c  ", "the the", "no  one   is", "\n\n  \n", "     ", "éa ▁b"])
def test_segmentations_are_the_best_of_all(piece_model, text):
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    usual = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    scores = {vocabulary.id_to_piece(i).replace("▁", " "): vocabulary.get_score(i) for i in usual}
    whole = " " + text

    def ways(start: int) -> list[float]:
        """The scores of all segmentations of the text from ``start`` on."""
        if start == len(whole):
            return [0.0]
        steps = {end: scores[whole[start:end]] for end in range(start + 1, len(whole) + 1) if whole[start:end] in scores}
        if start + 1 not in steps:
            steps[start + 1] = -2.0 * len(scores) * len(whole[start].encode())
        return [score + rest for end, score in steps.items() for rest in ways(end)]

    found = [score for score, _ in Segmenter(piece_model).encode(text)]
    assert found == pytest.approx(sorted(ways(0), reverse=True)[:4])


def test_segment_table(docs, piece_model):
    rows = segment(docs, piece_model, best=2).collect()
    first = [row for row in rows if row["rank"] == 1]
    assert len(first) == docs.count() and all(row.exact for row in first)
    assert {row.doc_id for row in first if not row.ids} == {4, 5}
    assert segment(docs.limit(0), piece_model).count() == 0


@pytest.mark.parametrize("run", [
    lambda d: near_duplicates(d), lambda d: pack_documents(d, tokenizer_file()), lambda d: replace_personal_data(d, "key"),
    lambda d: cross_entropy_difference(d, d), lambda d: kd_shards(d, "doc_id", [F.col("doc_id")], "text", "doc_id"),
])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_words_are_segmented_once_whatever_marks_follow(piece_model):
    found = segmentation.Segmenter(piece_model)
    found.encode("the house, the house. the house! the house?")
    assert found.top.cache_info().misses == 6
    assert segmentation.segmenter(piece_model, 4) is segmentation.segmenter(piece_model, 4)


def test_many_words_are_segmented_at_once_with_the_paths_of_each(piece_model):
    found = segmentation.Segmenter(piece_model)
    texts = [" ".join(words(seed, 60)) for seed in range(5)] + ["", "the  house", "\x00 " + "x" * 100]  # made up for the test
    together = list(found.encode_all(texts))
    assert found.top.cache_info().misses == 2  # a character without a piece, and a long word
    assert together == [found.encode(text) for text in texts]


def test_tasks_of_a_worker_share_the_word_encoder():
    assert packing.word_encoder(tokenizer_file()) is packing.word_encoder(tokenizer_file())


def test_small_numbers_are_packed_small():
    numbers = np.random.default_rng(1).integers(0, 40, 10_000)
    packed = language_model._pack(numbers)
    assert len(packed) < 9_000 and (language_model._unpack(pa.scalar(packed)) == numbers).all()


def test_fitting_grades_holds_little_beside_the_texts():
    texts = pa.chunked_array([[" ".join(words(seed, 1500)) for seed in range(2000)]])
    tracemalloc.start()
    quality._fit(texts, np.arange(2000) % 3, 3, 2, 1e-4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_common_features_are_those_of_the_whole_texts():
    texts = pa.chunked_array([[" ".join(words(seed % 40, 1500)) for seed in range(50)], ["", "a b", "a b a"]])
    used, found, bounds = quality._common_features(texts, 2)
    assert len(bounds) > 2 and found.dtype.itemsize == 12
    held = [(rows.start + f["row"], used[f["column"]], f["value"]) for rows, places in bounds for f in found[places]]
    whole = list(zip(*quality.features(texts.combine_chunks())))
    times = Counter(bucket for _, bucket, _ in whole)
    assert sorted(held) == sorted((row, bucket, np.float32(value)) for row, bucket, value in whole if times[bucket] >= 2)
