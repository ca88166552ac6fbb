"""Removing passages that repeat across documents, line by line.

Every line becomes an ID.  For each place in a document, the run of 1, 2, 4, 8, ...
lines that starts there gets a name made of the names of its two halves, so a few rounds of
doubling name runs of any length.  Places whose runs have one name are the suffixes
that share a prefix: an interval of the suffix array.  (Names are hashes and not ranks: which
suffix comes first makes no difference to what repeats, and hashing needs no global sort.)

A repeated passage counts if it has ``min_words`` words.  Each maximal repeated run
of that size is the union of the smallest large enough runs inside it, those that start at one of its
lines and those that end at one.  So it is enough to compare these: in each interval the
earliest run stays (by doc_id, then line), and the lines of the others are deleted.

Blank lines are skipped when runs are compared, and deleted when the lines
around them are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.common import marked, stored

#: Least words of a repeated passage whose later copies are deleted.
MIN_WORDS = 50


#: What tells documents apart: rows that repeat a document in full count as one.
_DOC = ["doc_id", "_content"]


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """The smallest runs with ``min_words`` words that start or end at each line:
    (doc_id, _content, name, first, last) with first and last as (place, line)."""
    lines = docs.select(*_DOC, F.posexplode(F.split("text", "\n")).alias("line", "_text"))
    place = Window.partitionBy(*_DOC).orderBy("line")
    lines = (lines.where(F.col("_text").rlike(r"\S"))
             .select(*_DOC, "line", _digest(F.trim("_text")).alias("n0"),
                     F.regexp_count("_text", F.lit(r"\S++")).cast("long").alias("_words"),
                     F.lag("line").over(place).alias("_before"))
             .where("_before IS NULL OR _before < line").drop("_before"))
    # A line has a word at least, so a run has min_words lines at most.
    levels = min_words.bit_length()
    for h in range(1, levels):
        later = F.lead(f"n{h - 1}", 2 ** (h - 1)).over(place)
        lines = lines.withColumn(f"n{h}", _digest(F.col(f"n{h - 1}"), later))
    lines = lines.select(
        *_DOC, F.struct(F.row_number().over(place).alias("place"), "line").alias("at"),
        F.sum("_words").over(place.rowsBetween(Window.unboundedPreceding, 0)).alias("_through"), "_words",
        F.array(*[f"n{h}" for h in range(levels)]).alias("_starting"),
        F.array(*[F.lag(f"n{h}", 2**h - 1).over(place) for h in range(levels)]).alias("_ending"),
    ).withColumn("_ahead", F.col("_through") - F.col("_words"))

    onward = Window.partitionBy(*_DOC).orderBy("_ahead").rangeBetween(0, min_words - 1)
    back = Window.partitionBy(*_DOC).orderBy("_through").rangeBetween(1 - min_words, 0)

    def run(first, last, starting, ending, words, needed) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), starting.alias("starting"),
                        ending.alias("ending"), (words >= min_words).alias("whole"), needed.alias("needed"))

    both = lines.select(
        *_DOC, run(F.col("at"), F.last("at").over(onward), F.col("_starting"), F.last("_ending").over(onward),
                   F.sum("_words").over(onward), F.lit(True)).alias("_from"),
        # Not needed if the run that starts at the same line is the same.
        run(F.first("at").over(back), F.col("at"), F.first("_starting").over(back), F.col("_ending"),
            F.sum("_words").over(back), F.col("_ahead") - F.first("_ahead").over(back) >= min_words).alias("_to"),
    ).select(*_DOC, F.explode(F.array("_from", "_to")).alias("run")).where(
        "run.whole AND run.needed").select(*_DOC, "run.*")
    # Two runs are equal if they are equally long and begin and end with the same
    # 2^h lines, where these overlap or meet.
    size = F.col("last.place") - F.col("first.place") + 1
    level = F.floor(F.log2(size)).cast("int") + 1
    return both.select(*_DOC, "first", "last", _digest(
        size.cast("string").cast("binary"), F.element_at("starting", level), F.element_at("ending", level)).alias("name"))


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, _content, runs): the stretches of lines that occurred before, as
    array<struct<first, last>> of line numbers from 0, in order and apart."""
    runs = stored(_runs(docs, min_words), "runs")
    start = F.struct(*_DOC, "first")
    origins = (runs.groupBy("name").agg(F.min(start).alias("_origin"), F.max(start).alias("_latest"))
               .where("_origin < _latest").drop("_latest"))
    later = runs.join(origins, "name").where(start > F.col("_origin")).select(*_DOC, "first", "last").distinct()
    inside = Window.partitionBy(*_DOC).orderBy("first", "last")
    reached = F.max("last.place").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first.place") <= reached + 1, 0).otherwise(1)
    stretches = (later.withColumn("_new", apart).withColumn("_stretch", F.sum("_new").over(inside))
                 .groupBy(*_DOC, "_stretch").agg(F.min("first.line").alias("first"), F.max("last.line").alias("last")))
    return stretches.groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text, lines, lines_removed) of every row: the text without later copies
    of passages that occurred before.  Null texts stay null and have no lines."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_content"))
    copies = stored(later_copies(keyed.where("doc_id IS NOT NULL AND text IS NOT NULL"), min_words), "copies")
    told = marked(keyed, copies, _DOC, "_touched")
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    untouched = told.where("NOT _touched").select(
        "doc_id", "text", F.when(F.col("text").isNull(), 0).otherwise(lines).cast("long").alias("lines"),
        F.lit(0).cast("long").alias("lines_removed"))

    joined = (told.where("_touched").withColumn("_lines", F.split("text", "\n")).drop("text")
              .join(copies, _DOC, "left"))
    # What stays lies between the end of one stretch and the start of the next.
    none = F.expr("cast(array() as array<struct<first: int, last: int>>)")
    runs = F.coalesce("runs", none)
    nowhere = F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    behind = F.struct(F.size("_lines").alias("first"), F.lit(0).alias("last"))
    gaps = F.zip_with(F.concat(F.array(nowhere), runs), F.concat(runs, F.array(behind)),
                      lambda a, b: F.slice("_lines", a["last"] + 2, b["first"] - a["last"] - 1))
    removed = F.aggregate(runs, F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return untouched.union(joined.select(
        "doc_id", F.array_join(F.flatten(gaps), "\n"), F.size("_lines").cast("long"), removed.cast("long")))
