"""SentencePiece encoding that knows which source bytes every piece came from.

A SentencePiece model normalises text before it cuts it: a compiled character
map replaces the longest prefix it knows at each place, and spaces become a
visible mark.  This module follows the map, records how many normalised bytes
each source byte gave, and so projects every piece back to the original text.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import sentencepiece_model_pb2 as model_format

from lookback.llm.text import extended

SPACE = "▁".encode()


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, and the text that replaces each."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.texts = compiled[4 + size:]
        self.starts = np.zeros(256, bool)
        self.starts[[b for b in range(256) if self.units and self._child(self._base(0, 0), b)[1]]] = True

    def _base(self, node: int, unit: int) -> int:
        unit = unit or self.units[0]
        return node ^ (unit >> 10) << ((unit & 1 << 9) >> 6)

    def _child(self, node: int, byte: int) -> tuple[int, int]:
        """The node for one more byte and its unit, which is 0 where no source string goes on."""
        node ^= byte
        unit = self.units[node] if node < len(self.units) else 0
        return node, unit if unit & (1 << 31 | 0xFF) == byte else 0

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest source string at this place and its replacement; length 0 if there is none."""
        found, node = (0, b""), self._base(0, 0)
        for n in range(at, len(data)):
            node, unit = self._child(node, data[n])
            if not unit:
                break
            node = self._base(node, unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = n + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found


class PieceModel:
    """A SentencePiece model with what is needed to trace its pieces."""

    def __init__(self, serialized: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        model = model_format.ModelProto.FromString(serialized)
        self.rules = model.normalizer_spec
        self.suffix = model.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = model_format.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.unknown = self.processor.unk_id()

    def normalized_sizes(self, data: bytes) -> tuple[int, np.ndarray]:
        """Normalised bytes before the text, and those that each of its bytes gives.

        A replaced string's bytes all count at its first source byte.
        """
        source = np.frombuffer(data, np.uint8)
        sizes = np.ones(len(data), np.int64)
        blank = source == ord(" ")
        at = 0
        for n in np.flatnonzero(self.map.starts[source]):
            if n >= at:
                length, text = self.map.longest(data, int(n))
                if length:
                    sizes[n:n + length] = 0
                    blank[n:n + length] = False
                    blank[n] = text == b" "
                    sizes[n] = len(text) + text.count(b" ") * (len(SPACE) - 1) * (text != b" ")
                    at = n + length
        if self.rules.remove_extra_whitespaces:
            shown = np.flatnonzero(sizes > 0)
            gap = blank[shown]
            extra = gap & np.concatenate([[True], gap[:-1]])
            last = len(gap) - int(np.argmin(gap[::-1])) if not gap.all() else 0
            extra[last:] = True
            sizes[shown[extra]] = 0
        width = len(SPACE) if self.rules.escape_whitespaces else 1
        sizes[blank & (sizes > 0)] = width
        return width * (self.rules.add_dummy_prefix and not self.suffix and bool(sizes.any())), sizes

    def encode(self, text: str | None) -> Encoded:
        """The pieces that the SentencePiece library itself gives for the whole text."""
        return Encoded(self, text or "", np.array(self.processor.encode(text or ""), np.int32))


@dataclass(frozen=True)
class Encoded:
    """A text's piece ids; its spans and decoded form are worked out when asked for."""

    model: PieceModel
    text: str
    ids: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Where each piece begins in the text's UTF-8 bytes, and the end of the last."""
        lengths = self.model.lengths[self.ids]
        for n in np.flatnonzero(self.ids == self.model.unknown):
            lengths[n] = len(self.pieces[n].encode())
        before, sizes = self.model.normalized_sizes(self.text.encode())
        source = np.repeat(np.arange(len(sizes)), sizes)
        places = np.concatenate([[0], np.cumsum(lengths)]) - before
        ends = np.append(source, len(sizes))
        return ends[np.clip(places, 0, len(source))] if len(source) else np.zeros(len(places), np.int64)

    @cached_property
    def pieces(self) -> list[str]:
        return self.model.processor.encode(self.text, out_type=str)

    @cached_property
    def decoded(self) -> str:
        return self.model.processor.decode(self.ids.tolist())


Columns = dict[str, tuple[str, Callable[[Encoded], object]]]
SPANS: Columns = {
    "piece_ids": ("array<int>", lambda e: e.ids),
    "piece_starts": ("array<int>", lambda e: e.bounds[:-1]),
    "piece_ends": ("array<int>", lambda e: e.bounds[1:]),
}


@cache
def load(name: str) -> PieceModel:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceModel(file.read())


def encode(docs: DataFrame, model_file: str, text: str = "text", columns: Columns = SPANS) -> DataFrame:
    """``docs`` with columns drawn from the encoding of each whole text; null is an empty text without pieces.

    By default the piece ids and each piece's first and end byte in the original text; ``columns`` names
    others, each with its type and a function of the ``Encoded`` text.  Columns of these names are replaced.
    Spark hands the model file to every executor.
    """
    docs = docs.drop(*columns)
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]
    schema = extended(docs.schema, ", ".join(f"`{c}` {kind}" for c, (kind, _) in columns.items()))
    kinds = [to_arrow_type(schema[c].dataType) for c in columns]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(name)
        for batch in batches:
            rows = []
            for value in batch.column(text):
                found = model.encode(value.as_py())
                rows.append([make(found) for _, make in columns.values()])
            made = [pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *columns])

    return docs.mapInArrow(scan, schema)


def decode(docs: DataFrame, model_file: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that a column of piece ids stands for; null ids give null."""
    docs = docs.drop(into)
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load(name).processor
        for batch in batches:
            texts = [None if x is None else processor.decode(x) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, into])

    return docs.mapInArrow(scan, extended(docs.schema, f"`{into}` string"))
