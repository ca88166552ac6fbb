"""Near-duplicate documents by banded DartMinHash signatures.

1. Every text becomes its set of five-word shingles (lower case, split at white
   space; a shorter text is one shingle).  Texts with equal sets form one class
   at once, so thousands of copies go on as a single row.
2. Signatures are cut into bands.  Any two classes that agree in a band are compared on
   their whole shingle sets.  Those of bands with few classes meet as pairs.  The classes
   of a fuller band are dealt into blocks, and a task compares two blocks at a time.  It
   returns a row for each class and not for each pair.
3. Classes that are similar enough are linked and make a group; its smallest doc_id stays.

Texts without a word, null ones included, are near nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.common import matching, stored, without
from cardmart.llm.darts import mix, signatures
from cardmart.llm.pieces import REMEMBERED
from cardmart.operators.graph import linked_groups

#: Words of a shingle.
SHINGLE = 5

#: Least share of common shingles in all shingles of two near duplicates.
SIMILARITY = 0.8

#: Bands of a signature and coordinates of a band.  Of pairs with just the least
#: similarity, 99.98 % agree in some band.
BANDS, ROWS = 16, 4

#: Shingles that are handled at once.
_AT_ONCE = 100_000

#: Most classes of a band that are compared as pairs.  A pair's sets are sent once, however
#: many bands it shares; in blocks a class is sent for every band.
FEW = 8

#: Shingles in a block of classes.  Each class counts as ``_LEAST`` more, which bounds the
#: number of classes as well.
BLOCK, _LEAST = 300_000, 200

#: Different shingles that a table of classes and shingles has at once.
_COLUMNS = 2048


class _Words(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, words: dict) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    found = text.lower().split() if text else []
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    if not found:
        return hashes
    width, step = min(SHINGLE, len(found)), np.uint64(0x100000001B3)
    total = np.zeros(len(found) - width + 1, np.uint64)
    for k in range(width):
        total = mix(total * step + hashes[k:len(found) - width + 1 + k])
    return np.unique(total)


def _signed(batches):
    """(doc_id, content, bands, size) of texts with words; ``content`` names the shingle
    set, which has ``size`` shingles."""
    words, powers = _Words(), np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        ids, sets, waiting = [], [], 0
        texts = batch.column("text")
        for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            own = shingles(texts[k].as_py(), words)
            if own.size:
                ids.append(doc_id)
                sets.append(own)
                waiting += own.size
            if sets and (waiting >= _AT_ONCE or k == batch.num_rows - 1):
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                found = signatures(np.concatenate(sets), np.ones(waiting), sizes, BANDS * ROWS)
                bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for r in range(ROWS):
                    bands = mix(bands * powers + found[:, r::ROWS])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([xxhash.xxh128_digest(s) for s in sets], pa.binary()),
                     pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).reshape(-1)), BANDS)
                     .cast(pa.list_(pa.int64())), pa.array(sizes)], ["doc_id", "content", "bands", "size"])
                ids, sets, waiting = [], [], 0


def _shingle_sets(batches):
    words = _Words()
    for batch in batches:
        sets = [shingles(t, words).view(np.int64) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                         ["doc_id", "shingles"])


def _held_bands(classes: DataFrame) -> DataFrame:
    """(class_id, held) of classes that share a band: ``held`` has the shared ones, those with
    the fewest classes first, as struct<classes, band, blocks>."""
    each = classes.select("class_id", "size", F.explode("bands").alias("band"))
    full = (each.groupBy("band").agg(F.count("*").alias("classes"), F.sum(F.col("size") + _LEAST).alias("_all"))
            .where("classes > 1")
            .select("band", "classes", F.least("classes", F.ceil(F.col("_all") / BLOCK)).alias("blocks")))
    return each.join(full, "band").groupBy("class_id").agg(
        F.sort_array(F.collect_list(F.struct("classes", "band", "blocks"))).alias("held"))


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Distinct (low, high) pairs of all classes that agree in a band."""
    together = (classes.select("class_id", F.explode("bands").alias("band")).groupBy("band")
                .agg(F.sort_array(F.collect_set("class_id")).alias("ids")))
    two = F.expr("flatten(transform(ids, (x, i) -> transform(slice(ids, i + 2, size(ids)), "
                 "y -> struct(x AS low, y AS high))))")
    return together.select(F.explode(two).alias("_pair")).select("_pair.low", "_pair.high").distinct()


def checked_pairs(sets: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(low, high, similarity) of the pairs whose shingle sets are at least that similar."""
    low, high = sets.toDF("low", "_a"), sets.toDF("high", "_b")
    common = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(low, "low").join(high, "high")
            .select("low", "high", (common / (F.size("_a") + F.size("_b") - common)).alias("similarity"))
            .where(F.col("similarity") >= similarity))


def _common(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of common values of every set in ``left`` with every set in ``right``."""
    owner = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, value, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, value = owner[shared[value]], (np.cumsum(shared) - 1)[value[shared[value]]]
    order = np.argsort(value)
    owner, value = owner[order], value[order]
    total = np.zeros((left.size, right.size), np.int32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(value, [start, start + _COLUMNS]))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owner[part], value[part] - start] = 1
        total += (has[left] @ has[right].T).astype(np.int32)
    return total


def _cells(batches):
    """Tables of the rows with one ``cell``, from batches in which these follow each other."""
    waiting, last = [], None
    for batch in batches:
        names = batch.column("cell").to_pylist()
        starts = [k for k, name in enumerate(names) if k == 0 or name != names[k - 1]]
        for start, end in zip(starts, [*starts[1:], len(names)], strict=True):
            if waiting and names[start] != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = names[start]
    if waiting:
        yield pa.Table.from_batches(waiting)


def _some_member(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric table of links, the first row that it is connected with."""
    first = np.full(len(near), -1)
    for k in range(len(near)):
        reached = np.array([k] if first[k] < 0 else [], np.int64)
        while reached.size:
            first[reached] = k
            reached = np.flatnonzero(near[reached].any(axis=0) & (first < 0))
    return first


def _compare_blocks(similarity: float):
    def run(batches):
        for table in _cells(batches):
            ids, block, before, sets = (table.column(c).combine_chunks() for c in (
                "class_id", "block", "before", "shingles"))
            ids, block, cell = ids.to_numpy(), block.to_numpy(), table.column("cell")[0].as_py()
            left, right = (np.flatnonzero(block == cell[side]) for side in ("low", "high"))
            size, common = sets.value_lengths().to_numpy(), _common(sets, left, right)
            linked = common / (size[left][:, None] + size[right] - common) >= similarity
            # Classes that share an earlier band are compared there.
            linked &= (_common(before, left, right) == 0) & (ids[left][:, None] != ids[right])
            near = np.zeros((ids.size, ids.size), bool)
            near[np.ix_(left, right)] = linked
            near |= near.T
            links = near.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[links > 0]) for x in (ids, ids[_some_member(near)], links)],
                ["class_id", "other", "links"])

    return run


def links_in_full_bands(held: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(class_id, other, links) from comparing all classes of each band with more than
    ``FEW``: how many others a class is linked to, and one that it is connected with.
    A class has several rows; the sum of ``links`` counts every link once, without
    those of pairs that also share a band of few classes."""
    rows = (held.select("class_id", "held.band", F.posexplode("held").alias("place", "own"))
            .where(F.col("own.classes") > FEW)
            .select("class_id", F.expr("slice(band, 1, place)").alias("before"), "own.band", "own.blocks",
                    F.expr("pmod(xxhash64(class_id, own.band), own.blocks)").alias("block")))
    cells = F.expr("transform(sequence(0L, blocks - 1), x -> "
                   "struct(band, least(x, block) AS low, greatest(x, block) AS high))")
    return (rows.select("class_id", "before", "block", F.explode(cells).alias("cell"))
            .join(sets, "class_id").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compare_blocks(similarity), "class_id long, other long, links long"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, links) of every row: the document of its
    group that stays, the group's rows, and how many other classes its class is linked
    to.  Rows that share a doc_id are taken for one document.  Rows without one count in
    their group's size, but can't be named and stay."""
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_signed, "doc_id long, content binary, bands array<long>, size long"), "signatures")
    named_row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "bands", "size"))
    classes = stored(signed.groupBy("content").agg(F.min(named_row).alias("_first"))
                     .select("content", F.col("_first.doc_id").alias("class_id"), "_first.bands", "_first.size"),
                     "classes")
    held = stored(_held_bands(classes.where("class_id IS NOT NULL")), "held-bands")
    sets = stored(matching(docs, held.select(F.col("class_id").alias("doc_id")), ["doc_id"])
                  .mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"), "shingles").toDF(
                      "class_id", "shingles")
    few = held.select("class_id", F.expr(f"filter(held, x -> x.classes <= {FEW}).band").alias("bands"))
    pairs = stored(checked_pairs(sets, candidate_pairs(few), similarity), "links")
    full = stored(links_in_full_bands(held, sets, similarity), "links-in-full-bands")
    groups = linked_groups(pairs.select("low", "high").union(full.select("class_id", "other")))
    degree = (pairs.select(F.explode(F.array("low", "high")).alias("class_id"), F.lit(1).alias("links"))
              .unionByName(full.select("class_id", "links")).groupBy("class_id").agg(F.sum("links").alias("links")))
    named = (classes.select("content", "class_id")
             .join(groups.toDF("class_id", "group_id"), "class_id", "left")
             .join(degree, "class_id", "left")
             .select("content", F.coalesce("group_id", "class_id").alias("keep_id"),
                     F.coalesce("links", F.lit(0)).alias("links")))
    member = signed.select("doc_id", "content").join(named, "content").drop("content")
    sizes = member.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    grouped = member.join(sizes, "keep_id").dropDuplicates(["doc_id"])
    return (docs.select("doc_id").join(grouped, "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    dropped = near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id")
    return without(docs, stored(dropped, "near-copies"), "doc_id")
