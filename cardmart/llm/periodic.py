"""Runs of words that repeat with a fixed period, such as looping boilerplate.

A text has period q over a stretch if words q apart are the same there: the word at i equals
the one at i - q, so the pair lies on the diagonal with lag q.  Words are read once.  The
earlier occurrences of each one show on which diagonals it matches, a diagonal's start is
remembered while it keeps matching, and when it ends after a sufficient length its run is
reported at once.  Only diagonals that match now are held.

The shortest run matches on five words in a row, so occurrences are looked up for five words
at a time.  In ordinary prose these hardly ever recur, and few diagonals arise at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run holds its period so many times at least, and has so many words at least.
TIMES, WORDS = 4, 6

#: Words in a row that match on the diagonal of the shortest possible run.
_GRAM = WORDS - 1


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, by start and period.

    The period is the smallest that the run has."""
    grams = list(zip(*[words[k:] for k in range(_GRAM)]))
    if len(set(grams)) == len(grams):
        return []
    runs: list[tuple[int, int, int]] = []

    def ended(lag: int, start: int, end: int) -> None:
        length = end - start + lag
        if length >= max(WORDS, TIMES * lag):
            runs.append((start - lag, length, lag))

    seen: dict[tuple, list[int]] = defaultdict(list)
    matching: dict[int, int] = {}  # lag: first word that matches on its diagonal
    for first, gram in enumerate(grams):
        last, earlier, now = first + _GRAM - 1, seen[gram], {}
        k = len(earlier) - 1
        while k >= 0:
            lag = first - earlier[k]
            start = matching.get(lag)
            if start is None:
                start = first
                while start > lag and words[start - 1] == words[start - 1 - lag]:
                    start -= 1
            now[lag] = start
            # Where period q holds over at least q + lag words, a longer lag matches only because
            # of q, or has begun so late that it will be met again when q ends.
            k = min(k, bisect_left(earlier, first - (last - start + 1), 0, k + 1)) - 1
        for lag, start in matching.items():
            if lag not in now and words[last] != words[last - lag]:
                ended(lag, start, last)
        matching = now
        earlier.append(first)
    for lag, start in matching.items():
        ended(lag, start, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    kept, done = [], 0
    dropped = sorted((start + period, start + length) for start, length, period in runs)
    for first, after in dropped:
        kept += words[done:first]
        done = max(done, after)
    return b" ".join(kept + words[done:])


_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

#: Bytes of collapsed texts that are handed on together.
_BATCH_BYTES = 8 << 20


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others = batch.drop_columns(["text"])
        done, size, runs, texts = 0, 0, [], []
        for place, text in enumerate(batch.column("text").cast(pa.binary()), 1):
            words = (text.as_py() or b"").split()
            runs.append(periodic_runs(words))
            texts.append(collapsed(words, runs[-1]))
            size += len(texts[-1])
            if size > _BATCH_BYTES or place == batch.num_rows:
                columns = [pa.array(runs, pa.list_(_RUN)), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*others.slice(done, place - done).columns, *columns],
                                                 [*others.schema.names, "runs", "collapsed"])
                done, size, runs, texts = place, 0, [], []


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """The documents with ``runs``, an array of (start, length, period) in words, and ``collapsed``, the
    words that stay when each run keeps only its first period, instead of ``text``.

    Words are what stands between ASCII blanks.  A null or empty text has no runs and collapses
    to an empty one.  Columns named ``runs`` or ``collapsed`` are replaced."""
    others = documents.drop("runs", "collapsed")
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([f for f in others.schema if f.name != "text"]
                          + [T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return others.mapInArrow(_collapse, schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, n_runs), the longest run (of equal ones the first, then the one with the
    smaller period; nulls if there is none), and fingerprints of all runs and of the collapsed text."""
    found = collapse_periodic_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
