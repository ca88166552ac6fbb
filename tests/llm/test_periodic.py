"""Periodic runs against a search of all periods and places, on invented words."""

import random

from cardmart.llm.periodic import TIMES, WORDS, collapse_periodic_runs, collapsed, periodic_runs, run_digests


def all_runs(words):
    """Every maximal stretch of every period, of which the smallest period per stretch counts."""
    found = {}
    for q in range(1, len(words) // TIMES + 1):
        start = None
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                start = i - q if start is None else start
            elif start is not None:
                if i - start >= max(WORDS, TIMES * q):
                    found.setdefault((start, i - start), q)
                start = None
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_against_all_periods():
    draw, with_runs = random.Random(5), 0
    for _ in range(6000):
        letters = draw.choice([b"a", b"ab", b"abc", b"abcdefghijkl"])
        words = []
        while len(words) < draw.randrange(1, 120):
            part = [bytes([draw.choice(letters)]) for _ in range(draw.randrange(1, 9))]
            words += (part * draw.randrange(1, 9))[:draw.randrange(1, 60)]
        runs = periodic_runs(words)
        assert runs == all_runs(words)
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert collapsed(words, runs) == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        with_runs += bool(runs)
    assert with_runs > 1000


def test_long_texts_of_one_word_or_phrase():
    assert periodic_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    phrase = [str(k).encode() for k in range(70)]
    assert periodic_runs([b"x"] + phrase * 900 + [b"y"]) == [(1, 63_000, 70)]


def test_documents(spark):
    rows = [(1, "buy now " * 5 + "é ok", 9), (2, None, 9), (3, "", 9), (None, " \t\r\n\x0b\x0c", 9), (1, "one two", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = collapse_periodic_runs(docs).collect()
    assert [tuple(r) for r in got[0].runs] == [(0, 10, 2)] and got[0].collapsed == "buy now é ok"
    assert [r.collapsed for r in got[1:]] == ["", "", "", "one two"]
    first = run_digests(docs).collect()[0]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 10, 2, 5000)
    assert run_digests(docs.limit(0)).count() == 0
