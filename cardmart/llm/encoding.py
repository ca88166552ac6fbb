"""Encoding whole documents into SentencePiece ids and back.

``encode_documents`` gives the ids and each piece's byte span in the original
text, ready for training data or for pointing back into a document.
``encoding_digests`` gives fingerprints of ids, decoded text and spans instead, to
compare a corpus between tokenizer versions without storing every id.
A null text counts as empty; every row gives one row, repeated ids too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardmart.llm.common import map_texts
from cardmart.llm.pieces import encoder, read_model


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, ids, starts, ends): piece ids without an end id, and where each
    piece lies in the text's UTF-8 bytes (end exclusive)."""
    model = read_model(model_path)
    numbers = T.ArrayType(T.LongType())
    added = T.StructType([T.StructField(c, numbers) for c in ("ids", "starts", "ends")])

    def start():
        own = encoder(model)

        def compute(texts):
            spans = [own.spans(t or "") for t in texts]
            return tuple([[x[k] for x in row] for row in spans] for k in range(3))
        return compute

    return map_texts(docs.select("doc_id", "text"), added, start)


def encoding_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, spans_sha256) with the end id counted.
    The last one is made from the pieces' ends in the text's bytes, as 64-bit numbers."""
    model = read_model(model_path)
    added = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add(
        "decoded_sha256", "string").add("spans_sha256", "string")

    def start():
        own = encoder(model)

        def compute(texts):
            counts, ids, decoded, spans = [], [], [], []
            for text in texts:
                line, back, ends = own.encode_with_ends(text or "")
                counts.append(line.count(" ") + 1)
                ids.append(hashlib.sha256(line.encode()).hexdigest())
                decoded.append(hashlib.sha256(back.encode()).hexdigest())
                spans.append(hashlib.sha256(ends.astype("<i8").tobytes()).hexdigest())
            return counts, ids, decoded, spans
        return compute

    return map_texts(docs.select("doc_id", "text"), added, start)
