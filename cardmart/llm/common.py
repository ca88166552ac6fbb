"""Helpers shared by the corpus jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.config import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder in the shared work folder."""
    return f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back,
    so that later steps neither repeat its work nor depend on the executors
    that did it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, added: T.StructType,
              start: Callable[[], Callable[[list], tuple[list, ...]]],
              text: str = "text") -> DataFrame:
    """``df`` without its text column, plus columns computed from the texts.

    ``start`` is called once per task and returns a function that takes a list
    of texts (None where null) and returns one list per column of ``added``.
    """
    kept = [f for f in df.schema.fields if f.name != text]
    names = [f.name for f in added]
    kinds = [_arrow(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            columns = compute(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept]
                + [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                [f.name for f in kept] + names)

    return df.mapInArrow(run, T.StructType(kept + list(added)))


def _arrow(kind: T.DataType) -> pa.DataType:
    return {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(),
            "array<bigint>": pa.list_(pa.int64())}[kind.simpleString()]


#: Bits of a membership filter; it never takes more than 8 MB.
_FILTER_BITS = 1 << 26


def marked(df: DataFrame, wanted: DataFrame, keys: list[str], mark: str) -> DataFrame:
    """``df`` with a column ``mark``: false for rows whose keys are surely not
    in ``wanted``, true for all others (those that are, and a few more).

    Whole texts are costly to shuffle, and often only few of them take part in
    a join.  The keys of ``wanted`` set bits of a bitmap of fixed size, which every task
    can hold, so that rows without a partner needn't move.
    """
    def slot() -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(_FILTER_BITS)) + 1

    bits = wanted.groupBy(F.bitmap_bucket_number(slot()).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot())).alias("_bits"))
    place = F.bitmap_bit_position(slot())
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    bit = F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1
    return (df.withColumn("_bucket", F.bitmap_bucket_number(slot())).join(F.broadcast(bits), "_bucket", "left")
            .withColumn(mark, F.coalesce(bit, F.lit(False))).drop("_bucket", "_bits"))


def matching(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys are in ``wanted``; only these are shuffled."""
    return marked(df, wanted, keys, "_there").where("_there").drop("_there").join(wanted, keys, "left_semi")


def without(df: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``unwanted``, rows with a null key included."""
    told = marked(df, unwanted, [key], "_there")
    return (told.where("NOT _there").select(df.columns)
            .union(told.where("_there").join(unwanted.select(key), key, "left_anti").select(df.columns)))
