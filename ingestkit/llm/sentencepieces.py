"""SentencePiece encoding and decoding of whole texts by weighted transducers.

Three transducers are compiled from a model file and composed with each text:
the normaliser (spaces become U+2581, one is put before the text), the piece
transducer of ``bpe`` and the byte fallback (a character without a piece becomes
its bytes). The cheapest path through the composition is the encoding.

Where no piece holds U+2581 after another character, every path passes through
the same state before each U+2581 that follows another character. Paths are
therefore found once per distinct stretch of text between such places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ingestkit.llm import arrays
from ingestkit.llm.bpe import PieceTransducer

MARK = "▁"
MARK_BYTES = np.frombuffer(MARK.encode(), np.uint8)
#: Encoded stretches that a worker remembers before it starts afresh.
REMEMBERED = 500_000


class SentencePieceTransducer:
    """Encoder and decoder of one SentencePiece model of the merging kind with byte fallback."""

    def __init__(self, model: bytes):
        held = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(held.get_piece_size())
        self.normal = {held.id_to_piece(i): i for i in numbers
                       if not (held.is_control(i) or held.is_unknown(i) or held.is_byte(i) or held.is_unused(i))}
        self.bytes = {int(held.id_to_piece(i)[3:5], 16): i for i in numbers if held.is_byte(i)}
        if len(self.bytes) != 256 or held.normalize(" a  bﬁ ") != f"{MARK}{MARK}a{MARK}{MARK}bﬁ{MARK}":
            raise ValueError("the model needs byte fallback and a normaliser that only marks spaces")
        order = {piece: -held.get_score(i) for piece, i in self.normal.items()}
        self.paths = PieceTransducer(self.normal, lambda left, right: order.get(left + right)).paths
        if any(MARK in piece.lstrip(MARK) for piece in self.normal):
            raise ValueError("a piece with a space after another character is not supported")
        written = [b""] * len(numbers)
        for piece, i in self.normal.items():
            written[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            written[i] = bytes([byte])
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.lengths = np.array([len(x) for x in written], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.known: dict[bytes, bytes] = {}

    def learn(self, stretches: list[bytes]) -> None:
        """Finds the cheapest path of each stretch that isn't remembered yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [x.decode().replace(" ", MARK) for x in stretches if x not in self.known]
        for at, path in self.paths(new):
            found = []
            for piece in path:
                number = self.normal.get(piece)
                found += [number] if number is not None else [self.bytes[b] for b in piece.encode()]
            self.known[new[at].replace(MARK, " ").encode()] = np.array(found, np.int32).tobytes()

    def encode(self, part: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts, and where those of each text begin."""
        held = arrays.valid(part)
        # The normaliser: a space before each text that isn't empty; U+2581 and a space are the same symbol.
        own = [b" " + x if x else x for x in (held.data[a:b].tobytes().replace(MARK.encode(), b" ")
                                              for a, b in zip(held.bounds, held.bounds[1:]))]
        data = np.frombuffer(b"".join(own), np.uint8)
        bounds = np.cumsum([0, *map(len, own)])
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(bounds), np.int64)
        space = data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        cuts = np.append(np.flatnonzero(cut), len(data))
        codes, distinct = arrays.distinct_pieces(data, cuts)
        self.learn(distinct)
        encoded = [self.known[x] for x in distinct]
        lengths = np.array([len(x) // 4 for x in encoded], np.int64)
        starts = np.cumsum(lengths) - lengths
        numbers = np.frombuffer(b"".join(encoded), np.int32)[arrays.flat_ranges(starts[codes], lengths[codes])]
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return numbers, ends[np.searchsorted(cuts, bounds)]

    def decode(self, numbers: np.ndarray, bounds: np.ndarray) -> arrays.Texts:
        """The texts of encoded texts, without the space that encoding puts first."""
        lengths = self.lengths[numbers]
        data = self.written[arrays.flat_ranges(self.offsets[numbers], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        first = ends[:-1][ends[1:] > ends[:-1]]
        kept = np.ones(len(data), bool)
        kept[first[data[first] == 0x20]] = False
        gone = np.concatenate([[0], np.cumsum(~kept)])
        return arrays.Texts(data[kept], ends - gone[ends])


@lru_cache(maxsize=2)
def compiled(model: bytes) -> SentencePieceTransducer:
    """The transducer of a model file, compiled once per worker process."""
    return SentencePieceTransducer(model)


def _model(docs: DataFrame, path: str):
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text; one row per input row: the key, ``ids``, ``n_tokens`` and ``round_trip``.

    ``model`` is a model file on the driver; its content is broadcast (a
    vocabulary, so its size is fixed). ``round_trip`` says whether decoding
    ``ids`` gives the text again; only malformed UTF-8 and the character U+2581,
    which the format uses for spaces, do not. A null or empty text has no tokens.
    """
    held = _model(docs, model)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.LongType()), T.StructField("round_trip", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = compiled(held.value)
        for batch in arrays.blocks(batches, text):
            part = arrays.texts(batch.column(text))
            numbers, bounds = coder.encode(part)
            again = coder.decode(numbers, bounds)
            same = np.diff(again.bounds) == np.diff(part.bounds)
            if same.all():
                wrong = np.concatenate([[0], np.cumsum(again.data != part.data)])
                same = wrong[part.bounds[1:]] == wrong[part.bounds[:-1]]
            else:
                same = np.array([again.data[a:b].tobytes() == part.data[c:d].tobytes() for a, b, c, d in zip(
                    again.bounds, again.bounds[1:], part.bounds, part.bounds[1:])], bool)
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers)),
                pa.array(np.diff(bounds)), pa.array(same)], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Texts of encoded documents: the key and ``text``; null or no ids give an empty text."""
    held = _model(encoded, model)
    schema = T.StructType([T.StructField(key, encoded.schema[key].dataType), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = compiled(held.value)
        for batch in batches:
            lists = [np.asarray(x or [], np.int64) for x in batch.column(ids).to_pylist()]
            bounds = np.cumsum([0, *map(len, lists)])
            part = coder.decode(np.concatenate([np.empty(0, np.int64), *lists]), bounds)
            own = [part.data[a:b].tobytes().decode(errors="replace") for a, b in zip(part.bounds, part.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(own, pa.string())], names=schema.names)

    return encoded.select(key, ids).mapInArrow(run, schema)
