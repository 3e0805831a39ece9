"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams that both contain (a blended
spectrum kernel on presence, normalised for each length of n-gram). Kernel ridge
regression, one language against the rest, is fitted on a bounded sample with
Nyström landmarks. The kernel is a product of presence vectors, so the landmarks
fold into one weight matrix, and a batch of texts is scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm import arrays

LENGTHS = (1, 2, 3, 4)
#: n-grams of one length are hashed to so many values.
VALUES = 4096
#: Texts whose presence vectors are held at once.
ROWS = 1024
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def presence(part: arrays.Texts) -> np.ndarray:
    """Whether each text holds each hashed n-gram: texts by lengths by values."""
    data, n = arrays.LOWER[part.data].astype(np.uint32), len(part.bounds) - 1
    out = np.zeros((n, len(LENGTHS), VALUES), bool)
    owner = np.repeat(np.arange(n), np.diff(part.bounds))
    left = part.bounds[1:][owner] - np.arange(len(data))  # bytes to the end of the text
    gram = np.zeros(len(data), np.uint32)
    for i, length in enumerate(LENGTHS):
        gram = gram[:len(data) - length + 1] * np.uint32(257) + data[length - 1:] + np.uint32(1)
        value = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        whole = left[:len(gram)] >= length
        out[owner[:len(gram)][whole], i, value[whole]] = True
    return out


def normalised(held: np.ndarray) -> np.ndarray:
    """Presence vectors scaled so that each length of n-gram has norm 1; texts by all values."""
    norm = np.sqrt(held.sum(2, keepdims=True, dtype=np.float32))
    return (held / np.maximum(norm, 1)).reshape(len(held), -1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the weight of each n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, part: arrays.Texts) -> np.ndarray:
        """Close to 1 for a text's language and to -1 for others; texts by languages."""
        return normalised(presence(part)) @ self.weights


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                  per_language: int = 400, landmarks: int = 300, ridge: float = 1e-3) -> LanguageModel:
    """Fits the model on at most ``per_language`` whole texts of each language, chosen by a hash of the key.

    Rows without text, language or letters teach nothing. Only presence vectors
    (2 kB a text) reach the driver.
    """
    known = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")).where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key"), "key"))
    chosen = known.select("key", "language").withColumn("place", place).where(F.col("place") <= per_language).select("key", "language")
    schema = T.StructType([T.StructField("language", T.StringType()), T.StructField("key", T.StringType()), T.StructField("held", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, "text"):
            for start in range(0, batch.num_rows, ROWS):
                own = batch.slice(start, ROWS)
                bits = np.packbits(presence(arrays.texts(own.column("text"))).reshape(own.num_rows, -1), axis=1)
                yield pa.RecordBatch.from_arrays([own.column("language"), own.column("key").cast(pa.string()),
                                                  pa.array([x.tobytes() for x in bits], pa.binary())], names=schema.names)

    rows = sorted(known.join(chosen.distinct(), ["key", "language"]).select("language", "key", "text").mapInArrow(run, schema).collect())
    names = sorted({r.language for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((len(LENGTHS) * VALUES, 0), np.float32))
    bits = np.frombuffer(b"".join(r.held for r in rows), np.uint8).reshape(len(rows), -1)
    features = normalised(np.unpackbits(bits, axis=1).astype(bool).reshape(len(rows), len(LENGTHS), VALUES))
    target = np.array([[1.0 if r.language == x else -1.0 for x in names] for r in rows])
    marks = features[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = (features @ marks.T) @ root
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(rows) * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: the key, ``lang_pred`` and ``score`` (0 to 1), one row per input row.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        for block in arrays.blocks(batches, text):
            for start in range(0, block.num_rows, ROWS):
                batch = block.slice(start, ROWS)
                part = arrays.texts(batch.column(text))
                whole = part.data.tobytes()
                letters = np.array([bool(known.languages) and bool(LETTER.search(whole[a:b].decode(errors="replace")))
                                    for a, b in zip(part.bounds, part.bounds[1:])], bool)
                names, score = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
                if letters.any():
                    scores = known.scores(part)
                    best = scores.argmax(1)
                    names[letters] = np.array(known.languages, object)[best[letters]]
                    score[letters] = np.clip((scores[np.arange(len(best)), best][letters] + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(names, pa.string()), pa.array(score)], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
