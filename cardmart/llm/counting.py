"""Token counts of whole documents, by a compiled finite-state counter.

Texts longer than a chunk are cut at spaces, where the counter's state doesn't
depend on what came before.  Their chunks are spread over the cluster and
counted on their own; a running sum over a text's chunks then gives the number
of tokens before each chunk, and its total.  One very long text so never keeps
a single task busy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.llm.common import map_texts
from cardmart.llm.pieces import SPACE, read_model
from cardmart.llm.transducer import counter

#: Characters after which a chunk ends at the next space.
CHUNK = 1 << 16

#: Most tokens that a document may have to fit a training sequence.
LIMIT = 4096


def _counted(df: DataFrame, model: bytes, text: str) -> DataFrame:
    """``df`` with the tokens of a text that starts with the added space."""
    def start():
        own = counter(model)
        return lambda texts: ([own.count(t, led=True) for t in texts],)

    return map_texts(df, T.StructType().add("n_tokens", "long"), start, text)


def chunk_counts(docs: DataFrame, model_path: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """For each chunk of the given texts, the document's other columns and
    (row_id, chunk, n_tokens, first_token); ``row_id`` tells rows with equal
    doc_id apart."""
    cut = F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(
        rf"(?s).{{{chunk}}}[ {SPACE}]*+[^ {SPACE}]*+|.+"), F.lit(0))
    rows = docs.withColumn("row_id", F.monotonically_increasing_id())
    chunks = rows.select(*[c for c in rows.columns if c != "text"],
                         F.posexplode(cut).alias("chunk", "part"))
    counts = _counted(chunks.repartition(docs.sparkSession.sparkContext.defaultParallelism * 4),
                      read_model(model_path), "part")
    earlier = Window.partitionBy("row_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def token_counts(docs: DataFrame, model_path: str | None = None, chunk: int = CHUNK,
                 limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row, without begin or
    end tokens.  A null text counts as empty and has no tokens."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    is_long = F.length("text") > chunk
    led = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text"))
    short = _counted(docs.where(~is_long).select("doc_id", size, led.alias("led")),
                     read_model(model_path), "led")
    long = docs.where(is_long).select("doc_id", size, "text")
    whole = chunk_counts(long, model_path, chunk).groupBy("row_id").agg(
        F.any_value("doc_id").alias("doc_id"), F.any_value("n_bytes").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens")).drop("row_id")
    return short.union(whole).withColumn("over_limit", F.col("n_tokens") > limit)
