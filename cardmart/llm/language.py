"""Language identification by piece unigrams, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability is the sum over all
of them, which a forward pass over its letters gives.  A text's score in a
language is the sum of its words' log probabilities, and the answer is the
language with the highest score.  Case, digits and punctuation don't count.

The piece probabilities are fitted by expectation maximisation on a sample of
whole labelled texts, whose size is a parameter: the model has a fixed number of
values, so beyond some thousand texts it hardly changes.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.llm.common import map_texts
from cardmart.llm.pieces import REMEMBERED, SPACE, encoder, read_model

#: Answer for a text that is null or has no letter.
UNDETERMINED = "und"

#: Labelled texts per language that the model is fitted on.
SAMPLE_TEXTS = 500

#: Probability of a letter or piece that a language's texts never used.
UNSEEN = 1e-7

#: After so many letters products are scaled up again, before they underflow.
_RESCALED = 32

#: Words that are scored at once; a worker remembers at least twice as many.
_AT_ONCE = 50_000

#: Probabilities held while words of one length are scored, at most about.
_VALUES = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    found = _WORD.findall(text.lower()) if text else []
    if not all(map(str.isalpha, found)):  # superscripts, fractions and the like are no letters
        return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return found


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _cuts(word: str, pieces, longest: int) -> list[tuple[int, int, str]]:
    """(start, end, piece) of every piece that occurs in a word, which has a
    leading space; a letter without a piece stands for itself."""
    text, found = SPACE + word, []
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - longest), end):
            if text[start:end] in pieces or end - start == 1:
                found.append((start, end, text[start:end]))
    return found


def _log_sum(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)


def _expected(counted, probs: dict[str, float], pieces, longest: int) -> dict[str, float]:
    """Expected uses of each piece in (word, times) rows of one language."""
    total: dict[str, float] = defaultdict(float)
    logs, unseen = {piece: math.log(p) for piece, p in probs.items()}, math.log(UNSEEN)
    for word, times in counted:
        cuts = [(start, end, piece, logs.get(piece, unseen)) for start, end, piece in _cuts(word, pieces, longest)]
        size = len(word) + 1
        before, after = [0.0] + [-math.inf] * size, [-math.inf] * size + [0.0]
        for start, end, _, log in cuts:
            before[end] = _log_sum(before[end], before[start] + log)
        for start, end, _, log in sorted(cuts, reverse=True):
            after[start] = _log_sum(after[start], after[end] + log)
        for start, end, piece, log in cuts:
            total[piece] += times * math.exp(before[start] + log + after[end] - before[size])
    return total


def fit(labelled: DataFrame, model_path: str | None = None, sample_texts: int = SAMPLE_TEXTS,
        rounds: int = 2) -> dict[str, dict[str, float]]:
    """Piece probabilities per language from ``text`` and ``lang`` of labelled
    documents.  The driver gets one value per language and piece used."""
    model = read_model(model_path)
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_texts / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    counted = (map_words(known.where(place < F.element_at(share, F.col("lang"))))
               .groupBy("lang", "word").agg(F.sum("times").alias("times")).checkpoint())

    probs: dict[str, dict[str, float]] = {lang: {} for lang in sizes}
    for k in range(rounds):
        now = probs

        def expect(batches, first=(k == 0)):
            pieces = encoder(model).scores
            longest = max(map(len, pieces))
            even = dict.fromkeys(pieces, 1 / len(pieces))
            for batch in batches:
                rows = defaultdict(list)
                for lang, word, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    rows[lang].append((word, times))
                out = [(lang, piece, n) for lang, own in rows.items()
                       for piece, n in _expected(own, even if first else now[lang], pieces, longest).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in out], pa.string()), pa.array([r[1] for r in out], pa.string()),
                     pa.array([r[2] for r in out], pa.float64())], ["lang", "piece", "n"])

        uses = (counted.mapInArrow(expect, "lang string, piece string, n double")
                .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
        totals = defaultdict(float)
        for r in uses:
            totals[r["lang"]] += r["n"]
        probs = {lang: {} for lang in sizes}
        for r in uses:
            probs[r["lang"]][r["piece"]] = max(UNSEEN, r["n"] / totals[r["lang"]])
    return {lang: own for lang, own in sorted(probs.items()) if own}


def map_words(known: DataFrame) -> DataFrame:
    """(lang, word, times), counted per batch of texts."""
    def run(batches):
        for batch in batches:
            seen: dict[tuple[str, str], int] = defaultdict(int)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for word in words(text):
                    seen[lang, word] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.string()),
                 pa.array(seen.values(), pa.int64())], ["lang", "word", "times"])
    return known.select("lang", "text").mapInArrow(run, "lang string, word string, times long")


class Scorer:
    """Log probabilities of words in every language; remembers recent words.

    The pieces form a tree with one node per beginning of a piece.  Words of one length are
    scored together: from every letter all of them walk down the tree at once.
    """

    def __init__(self, probs: dict[str, dict[str, float]]):
        self.languages = list(probs)
        pieces = set().union(*probs.values())
        self._longest = max(map(len, pieces), default=1)
        nodes = {"": 0}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                nodes.setdefault(piece[:k], len(nodes))
        edges = sorted((nodes[n[:-1]] << 21 | ord(n[-1]), i) for n, i in nodes.items() if n)
        self._edges = np.array([e for e, _ in edges] + [1 << 62], np.int64)
        self._next = np.array([i for _, i in edges] + [0], np.int64)
        # A beginning that is no piece has no probability; a lone letter always has one.
        self._probs = np.array([[own.get(n, UNSEEN) if n in pieces or len(n) == 1 else 0.0
                                 for own in probs.values()] for n in nodes])
        self._rows = np.zeros((REMEMBERED, len(probs)))
        self._at: dict[str, int] = {}

    def same_length(self, found: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations; a row per word, a column
        per language."""
        letters = np.array([SPACE + w for w in found]).view(np.uint32).reshape(len(found), -1).astype(np.int64)
        size = letters.shape[1]
        reach = np.zeros((size + 1, len(found), len(self.languages)))
        reach[0] = 1.0
        scale = np.zeros(reach.shape[1:])
        for start in range(size):
            if start and start % _RESCALED == 0:
                now = reach[start].copy()
                reach[start:start + self._longest] /= now
                scale += np.log(now)
            who, node = np.arange(len(found)), np.zeros(len(found), np.int64)
            for end in range(start + 1, size + 1):
                edge = node << 21 | letters[who, end - 1]
                at = np.searchsorted(self._edges, edge)
                known = self._edges[at] == edge
                if end == start + 1:
                    reach[end, who[~known]] += reach[start, who[~known]] * UNSEEN
                who, node = who[known], self._next[at[known]]
                if not who.size:
                    break
                reach[end, who] += reach[start, who] * self._probs[node]
        return np.log(reach[size]) + scale

    def _word_rows(self, found: list[str]) -> np.ndarray:
        at, lengths = self._at, defaultdict(list)
        new = set(found).difference(at)
        if len(at) + len(new) > REMEMBERED:
            at.clear()
            new = set(found)
        for word in new:
            lengths[len(word)].append(word)
        for length, equal in lengths.items():
            step = 1 + _VALUES // (length * len(self.languages))
            for k in range(0, len(equal), step):
                part = equal[k:k + step]
                self._rows[len(at):len(at) + len(part)] = self.same_length(part)
                at.update(zip(part, range(len(at), len(at) + len(part)), strict=True))
        return self._rows[np.fromiter(map(at.__getitem__, found), np.int64, len(found))]

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most probable language of each text, and its probability."""
        total = np.zeros((len(texts), len(self.languages)))
        judged = np.zeros(len(texts), bool)
        waiting: list[str] = []
        owners: list[int] = []
        starts: list[int] = []
        for k, text in enumerate(texts):
            found = words(text) if self.languages else []
            judged[k] = bool(found)
            for at in range(0, len(found), _AT_ONCE):
                owners.append(k)
                starts.append(len(waiting))
                waiting += found[at:at + _AT_ONCE]
                if len(waiting) >= _AT_ONCE:
                    np.add.at(total, owners, np.add.reduceat(self._word_rows(waiting), starts))
                    waiting, owners, starts = [], [], []
        if waiting:
            np.add.at(total, owners, np.add.reduceat(self._word_rows(waiting), starts))
        if not judged.any():
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.languages[b] if j else UNDETERMINED for b, j in zip(best, judged, strict=True)],
                np.where(judged, score, 0.0).tolist())


@functools.lru_cache(maxsize=1)
def _scorer(key: tuple) -> Scorer:
    return Scorer({lang: dict(own) for lang, own in key})


def identify(docs: DataFrame, probs: dict[str, dict[str, float]], text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``lang_pred`` and ``score`` (the answer's
    probability among the fitted languages).  Texts that are null or have no
    letter get ``und`` and 0, as does every text if nothing was fitted; of equally
    probable languages the first by name is taken."""
    key = tuple((lang, tuple(sorted(own.items()))) for lang, own in sorted(probs.items()))
    shared = docs.sparkSession.sparkContext.broadcast(key)  # one value per language and piece

    def start():
        return _scorer(shared.value)

    return map_texts(docs, T.StructType().add("lang_pred", "string").add("score", "double"), start, text)


def predict_languages(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.  The model learns
    from ``text`` and ``lang`` of two thirds of the labelled documents; the rest,
    marked held out, are there to measure accuracy on."""
    probs = fit(docs.where(~held_out(F.col("doc_id"))), model_path)
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), probs)


def keep_identified(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Documents whose language can be told, unchanged.  Rejected are those
    without a letter and those whose letters speak for no fitted language more
    than for all others together."""
    probs = fit(docs.where(~held_out(F.col("doc_id"))), model_path)
    if not probs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    marked = identify(docs.select(F.struct("*").alias("document"), "text"), probs)
    return marked.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0.5)).select("document.*")
