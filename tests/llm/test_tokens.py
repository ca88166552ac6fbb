"""Encoding, token counts and languages against the library and known labels."""

import hashlib
import math
import random
import struct
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cardmart.llm import counting, encoding, language
from cardmart.llm.pieces import CharacterMap, encoder, read_model
from cardmart.llm.transducer import counter

ODD = [None, "", " ", "a ", " a", "\n", "a\nb", "a \n b\n\n  x", "▁a▁▁ b", "日本語 テスト 𝒳", "\x00a", "<s>hi</s> <0x0A>",
       "é\t\r x", "a" * 3000, " " * 77 + "x" + " " * 33, "word " * 20000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def _random_texts(pieces, count=400):
    draw = random.Random(5)
    return ["".join(draw.choice(pieces).replace("▁", " ") for _ in range(draw.randint(1, 15))) for _ in range(count)]


def test_ids_spans_and_counts_equal_the_library(library):
    own, count = encoder(read_model()), counter(read_model())
    for text in [t or "" for t in ODD] + _random_texts(list(own.scores)):
        ids = library.encode(text)
        line, back = own.encode_and_decode(text)
        assert line.split(" ") == [str(i) for i in [*ids, own.end_id]] and back == library.decode(ids)
        spans, data = own.spans(text), text.encode()
        assert [s[0] for s in spans] == ids and b"".join(data[a:b] for _, a, b in spans) == data
        assert own.encode_with_ends(text)[2].tolist() == [end for _, _, end in spans]
        assert count.count(text) == len(ids)


def test_character_map_takes_the_longest_entry():
    # A trie with the entries "a" -> "x" and "ab" -> "y", laid out by hand: a unit
    # holds its children's base (from bit 10), whether it has a value (bit 8) and its label.
    units = [0] * 512
    units[0] = 1 << 10                       # children at 1 ^ label
    a = 1 ^ ord("a")
    units[a] = (a ^ 256) << 10 | 1 << 8 | ord("a")  # value at 256, children at 256 ^ label
    units[256] = 1 << 31 | 0
    b = 256 ^ ord("b")
    units[b] = (b ^ 300) << 10 | 1 << 8 | ord("b")
    units[300] = 1 << 31 | 2
    blob = (4 * 512).to_bytes(4, "little") + b"".join(u.to_bytes(4, "little") for u in units) + b"x\0y\0"
    entries = CharacterMap(blob)
    assert entries.longest(b"abc", 0) == (2, "y") and entries.longest(b"ac", 0) == (1, "x")
    assert entries.longest(b"ba", 0) is None


def test_documents_keep_every_row(spark, library):
    rows = [(k % 5, t, 9) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = counting.token_counts(docs, chunk=1000).collect()
    want = sorted((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    digests = encoding.encoding_digests(docs).collect()
    assert sorted(r.decoded_sha256 for r in digests) == sorted(
        hashlib.sha256(library.decode(library.encode(t or "")).encode()).hexdigest() for _, t, _ in rows)
    assert sorted(r.spans_sha256 for r in digests) == sorted(
        hashlib.sha256(struct.pack(f"<{len(r.ends)}q", *r.ends)).hexdigest()
        for r in encoding.encode_documents(docs).collect())
    assert counting.token_counts(docs.limit(0)).count() == encoding.encoding_digests(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = language.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(got) > 200 and (got.lang == got.lang_pred).mean() > 0.97 and got.score.between(0, 1).all()
    probs = language.fit(docs)
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "12 !?"), (None, "the " * 50000)], "doc_id long, text string")
    assert sorted(r.lang_pred for r in language.identify(odd, probs).collect()) == ["en", "und", "und", "und"]
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}


def _segmentations(word):
    return [[word]] + [[word[:k], *rest] for k in range(1, len(word)) for rest in _segmentations(word[k:])]


def test_words_are_summed_over_all_segmentations():
    probs = {"a": {"▁n": 0.2, "an": 0.3, "na": 0.1, "n": 0.05, "nan": 0.2}, "b": {"▁": 0.5, "a": 0.5}}
    pieces = set().union(*probs.values())
    scorer = language.Scorer(probs)
    for word in ("n", "nana", "banana", "éna"):
        want = [sum(math.prod(own.get(x, language.UNSEEN) if x in pieces or len(x) == 1 else 0 for x in cut)
                    for cut in _segmentations("▁" + word)) for own in probs.values()]
        assert np.allclose(scorer.same_length([word])[0], np.log(want))
    long = "▁" + "na" * 300  # by exact fractions, as the products underflow
    for own, got in zip(probs.values(), scorer.same_length([long[1:]])[0], strict=True):
        reach = [Fraction(1)]
        for end in range(1, len(long) + 1):
            reach.append(sum(reach[k] * Fraction(own.get(long[k:end], language.UNSEEN)) for k in range(max(0, end - 3), end)
                             if long[k:end] in pieces or end - k == 1))
        assert got == pytest.approx(math.log(reach[-1].numerator) - math.log(reach[-1].denominator))
    uses = language._expected([("na" * 400, 1)], probs["a"], pieces, 3)
    assert sum(len(piece) * n for piece, n in uses.items()) == pytest.approx(801)


def test_only_letters_tell_a_language(spark):
    rows = [(1, "² ½ ① 12", "x", 1), (2, "the m² " * 30, "x", 2), (3, "und die über " * 30, "y", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    probs = language.fit(docs)
    assert [r.lang_pred for r in language.identify(docs.drop("score"), probs).collect()] == ["und", "x", "y"]
    assert language.words("²m²½x") == ["m", "x"]
    kept = language.keep_identified(docs.withColumn("lang_pred", F.lit(0)))  # names of its own columns
    assert sorted((r.doc_id, r.score) for r in kept.collect()) == [(2, 2), (3, 3)]
