"""SentencePiece models: normalisation that remembers where every character
came from, encoding with byte spans, and decoding.

Texts are encoded segment by segment.  A segment starts at a run of spaces or
at a line break and reaches to the next one.  No vocabulary piece spans a
segment border (checked when the model is loaded), so merges never cross it and
the ids of a text are those of its segments in order.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
_NORMAL, _BYTE = 1, 6

#: Words that one worker remembers before it starts afresh.
REMEMBERED = 200_000


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, which travel to the executors with the job;
    by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        return f.read()


class CharacterMap:
    """The compiled character map of a model: a double-array trie of UTF-8 byte
    strings, each with its replacement."""

    def __init__(self, blob: bytes):
        self._units: tuple[int, ...] = ()
        if blob:
            size = struct.unpack_from("<I", blob)[0]
            self._units = struct.unpack_from(f"<{size // 4}I", blob, 4)
            self._replacements = blob[4 + size:]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, data: bytes, start: int) -> tuple[int, str] | None:
        """Length in bytes and replacement of the longest entry at ``start``."""
        units, found = self._units, None
        node = _child_base(units[0])
        for at in range(start, len(data)):
            node ^= data[at]
            if node >= len(units) or units[node] & 0x800000FF != data[at]:
                break
            unit = units[node]
            node ^= _child_base(unit)
            if unit >> 8 & 1:
                found = at + 1 - start, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, offset = found
        return length, self._replacements[offset:self._replacements.index(0, offset)].decode()


def _child_base(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes as the sentencepiece library does, and knows each piece's bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if spec.remove_extra_whitespaces or not (spec.add_dummy_prefix and spec.escape_whitespaces):
            raise ValueError("only models that keep white space and add a leading space are supported")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.scores):
            raise ValueError("a piece of this model spans words")
        self.end_id = next(i for i, p in enumerate(self.pieces) if p == "</s>")
        self._space_id = self.pieces.index(SPACE)
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._segments = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
        self._decimal = list(map(str, range(len(self.pieces))))
        self._n_bytes = np.array([1 if kind == _BYTE else len(p.replace(SPACE, " ").encode())
                                  for p, kind in zip(self.pieces, self.kinds, strict=True)], np.int64)

    def normalize(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """The text as it is encoded, and the original bytes of each character.
        The leading space that is added stands for no bytes."""
        data, at = text.encode(), 0
        out, source = [SPACE], [(0, 0)]
        while at < len(data):
            hit = self.map.longest(data, at) if self.map else None
            if hit is None:
                lead = data[at]
                size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                hit = size, data[at:at + size].decode()
            size, put = hit
            out.append(put.replace(" ", SPACE))
            source += [(at, at + size)] * len(put)
            at += size
        return ("".join(out), source) if text else ("", [])

    def segments(self, text: str, led: bool = False) -> list[str]:
        """The normalised text, cut where no piece can reach across.  ``led``:
        the text already starts with a space and gets no other."""
        if not text:
            return []
        plain = self.normalize(text)[0] if self.map else SPACE + text.replace(" ", SPACE)
        return self._segments.findall(plain, 1 if led else 0)

    def segment_ids(self, segments: list[str]) -> list[list[int]]:
        """Ids of each segment.  The library puts a space before what it is
        given: it replaces a segment's own first space, or is dropped again
        before a line break, with which it can't merge."""
        ids = self._library.encode([s[1:] if s[0] == SPACE else s for s in segments], num_threads=1)
        return [([self._space_id] if s == SPACE else x) if s[0] == SPACE else x[1:]
                for s, x in zip(segments, ids, strict=True)]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(id, start, end) of every piece, in bytes of the original text.
        The bytes of a character outside the vocabulary are pieces of their own."""
        source, out, at = self.normalize(text)[1], [], 0
        segments = self.segments(text)
        for ids in self.segment_ids(segments) if segments else []:
            pending = 0  # bytes of the current character that pieces have covered
            for i in ids:
                start, end = source[at]
                if self.kinds[i] == _BYTE:
                    pending += 1
                    first = self.pieces_byte(i) if pending == 1 else first
                    size = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                    out.append((i, start + pending - 1, start + pending)
                               if end - start == size else (i, start, end))
                    if pending == size:
                        at, pending = at + 1, 0
                else:
                    at += len(self.pieces[i])
                    out.append((i, start, source[at - 1][1]))
        return out

    def pieces_byte(self, i: int) -> int:
        """The value of a byte piece, which is written like ``<0x0A>``."""
        return int(self.pieces[i][3:5], 16)

    def encode_and_decode(self, text: str) -> tuple[str, str]:
        """The ids as decimal numbers with single spaces between them, end id
        included, and the text decoded from them."""
        return self.encode_with_ends(text)[:2]

    def encode_with_ends(self, text: str) -> tuple[str, str, np.ndarray]:
        """What ``encode_and_decode`` returns, and where each piece ends in the bytes of the
        original text.  A piece starts where the one before it ends."""
        ids = self._library.encode(text)
        if self.map or SPACE in text:  # pieces and their sources differ in length
            ends = np.array([end for _, _, end in self.spans(text)], np.int64)
        else:  # the leading space that is added stands for no bytes
            ends = self._n_bytes[ids].cumsum() - 1
        return " ".join([self._decimal[i] for i in [*ids, self.end_id]]), self._library.decode(ids), ends


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept for the later tasks of a worker."""
    return PieceEncoder(model)
