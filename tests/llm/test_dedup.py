"""Deduplication against brute force, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from cardmart.llm import exact_dedup, near_dedup, repeated_lines

SCHEMA = "doc_id long, text string, digest string, kept int"


def _texts():
    """Random texts, some of them edited copies of earlier ones."""
    draw, texts = random.Random(3), []
    for _ in range(120):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.randint(20, 200))]
        if texts and draw.random() < 0.5:
            words = draw.choice(texts)[:]
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = "edited"
        texts.append(words)
    return [" ".join(w) for w in texts] + [None, "", " ", "one", "One", "one", "x " * 30000]


def test_exact_copies(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], SCHEMA)
    same = {}
    for k, t in enumerate(texts):
        same.setdefault(t or "", []).append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in same.values() for k in g}
    # With a digest that many texts share, only whole texts can tell them apart.
    for digest in (exact_dedup.sha256, lambda t: F.substring(F.sha2(t, 256), 1, 1)):
        got = exact_dedup.exact_copies(docs, digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(texts)
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_each_text_stays_once_whatever_its_ids(spark):
    rows = [(1, "a"), (2, "a"), (1, "b"), (3, "c"), (3, "c"), (None, "a"), (None, "d"), (None, "d"), (4, None), (5, "")]
    docs = spark.createDataFrame([(k, t, "", 0) for k, t in rows], SCHEMA)
    got = [(r.doc_id, r.text) for r in exact_dedup.without_copies(docs).collect()]
    assert sorted(got, key=str) == sorted([(2, "a"), (1, "b"), (3, "c"), (None, "d"), (5, "")], key=str)


def test_near_duplicates(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], SCHEMA)
    words = near_dedup._Words()
    sets = [set(near_dedup.shingles(t, words).tolist()) for t in texts]
    group = list(range(len(texts)))
    for k, a in enumerate(sets):
        for j, b in enumerate(sets[:k]):
            if a and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[j], group[k]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.keep_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    assert near_dedup.without_near_copies(docs).count() == len(set(group))


def test_later_copies_of_long_passages_go(spark):
    line = [" ".join(f"l{k}w{j}" for j in range(20)) for k in range(8)]
    docs = {1: [line[0], line[1], line[2], line[3]],           # the first copy stays
            2: ["own", line[1], "", line[2], line[3], "end"],  # 60 words, a blank line between
            3: [line[0], "own", line[1], line[2]],             # 40 words together are too few
            4: [None], 5: [""], 6: [line[4]] * 5}              # repeats itself
    rows = [(k, None if v[0] is None else "\n".join(v), "", 0) for k, v in docs.items()]
    got = {r.doc_id: (r.text, r.lines_removed) for r in
           repeated_lines.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == ("\n".join(docs[1]), 0) and got[2] == ("own\nend", 4) and got[3] == ("\n".join(docs[3]), 0)
    assert got[4] == (None, 0) and got[5] == ("", 0) and got[6] == (line[4], 4)
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_classes_of_full_bands_meet_although_unlike_the_ends(spark):
    held = {0: [2], 1: [1], 2: [1, 2], 3: [1, 2], 8: [2], 9: [1]}
    pairs = near_dedup.candidate_pairs(spark.createDataFrame(list(held.items()), "class_id long, bands array<long>"))
    assert (2, 3) in {tuple(r) for r in pairs.collect()}


def test_copies_unlike_each_other_meet_through_their_original(spark, monkeypatch):
    draw, original = random.Random(5), [f"w{k}" for k in range(200)]
    texts = []
    for k in range(300):
        words = original[:]
        for place in draw.sample(range(200), 3) if k != 150 else []:
            words[place] = f"edited{k}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], SCHEMA)
    words = near_dedup._Words()
    sets = [set(near_dedup.shingles(t, words).tolist()) for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert links[150] == 299
    for block in (near_dedup.BLOCK, 20_000):  # all classes of a band in one block, and in several
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        got = near_dedup.near_duplicates(docs).collect()
        assert {r.keep_id for r in got} == {0} and {r.doc_id: r.links for r in got} == dict(enumerate(links))


def test_a_copy_without_id_keeps_no_others(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(None, text, "", 0), (4, text, "", 0), (5, text, "", 0), (6, f"{text} more", "", 0)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        4: (4, 4, True), 5: (4, 4, False), 6: (4, 4, False)}
