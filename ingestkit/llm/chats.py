"""Chat turns with typed content parts as training text.

The content of a turn is a list of parts: text, image, audio or document. A
visitor turns each into a piece of the turn's text. Attachments become
placeholders in their order, with their reference and the number of tokens that
a model puts in their place. Texts can't be taken for markers: control strings in
them are escaped, and ``read_turns`` undoes that.

Every turn is one row, also in the result, so a conversation of any length is
never gathered. The text of a conversation is that of its turns one after another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that tokenizers of common chat models read as markers.
OTHER_CONTROLS = ("<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]")
CONTROLS = (TURN_START, TEXT_START, TURN_END, *PLACEHOLDERS.values(), *OTHER_CONTROLS)

PART_FIELDS = {"type": "string", "text": "string", "uri": "string", "width": "int", "height": "int", "seconds": "double",
               "pages": "int"}
PART = f"struct<{', '.join(map(' '.join, PART_FIELDS.items()))}>"

# A control string starts with < or [ and has neither of them later on, so matches can't overlap.
# Escaping adds a backslash behind that first character, also where some stand there already.
_RESTS = "|".join(re.escape(x[1:]) for x in CONTROLS)
_PLAIN = rf"([<\[])(\\*)({_RESTS})"
_ESCAPED = rf"([<\[])\\(\\*)({_RESTS})"


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


@dataclass(frozen=True)
class PartVisitor:
    """What each type of part becomes: its piece of text, its reference, and the tokens it expands to.

    An image takes a token per square of ``patch`` pixels. Sizes that aren't known
    count as one token. Another type of part, or none, is read as a text.
    """

    patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        return (F.when(part["type"] == "image", self.image(part)).when(part["type"] == "audio", self.audio(part))
                .when(part["type"] == "document", self.document(part)).otherwise(self.text(part)))

    def text(self, part: Column) -> Column:
        return self._piece(None, escaped(F.coalesce(part["text"], F.lit(""))), F.lit(None), F.lit(0))

    def image(self, part: Column) -> Column:
        across, down = (F.ceil(part[side] / F.lit(self.patch)) for side in ("width", "height"))
        return self._attachment("image", part, across * down)

    def audio(self, part: Column) -> Column:
        return self._attachment("audio", part, F.ceil(part["seconds"] * F.lit(self.tokens_per_second)))

    def document(self, part: Column) -> Column:
        return self._attachment("document", part, part["pages"] * F.lit(self.tokens_per_page))

    def _attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return self._piece(kind, F.lit(PLACEHOLDERS[kind]), part["uri"], F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)))

    @staticmethod
    def _piece(kind: str | None, piece: Column, uri: Column, tokens: Column) -> Column:
        return F.struct(F.lit(kind).cast("string").alias("type"), piece.alias("piece"), uri.cast("string").alias("uri"),
                        tokens.cast("long").alias("n_tokens"))


def text_parts(text: Column) -> Column:
    """The parts of a turn that is only a text."""
    fields = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*(fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PART_FIELDS.items())))


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor(), trained_role: str = "assistant") -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, parts): its text, what is trained on, its attachments.

    ``loss_spans`` are the places (start and length in characters of ``formatted``) of the
    texts that a model learns to write: those of ``trained_role``. ``attachments`` has type, uri
    and n_tokens per placeholder, in the same order. Null roles and texts are empty, a turn
    without parts has an empty text, repeated turns stay, and further columns aren't carried along.
    """
    role = F.coalesce("role", F.lit(""))
    none = F.array().cast("array<struct<start: int, length: int>>")
    pieces = turns.select("conv_id", "turn", role.alias("role"), F.concat(F.lit(TURN_START), escaped(role), F.lit(TEXT_START)).alias("head"),
                          F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visitor.visit).alias("pieces"))
    start = F.struct(F.length("head").alias("at"), none.alias("spans"))

    def add(state: Column, x: Column) -> Column:
        size = F.length(x["piece"])
        span = F.array(F.struct((state["at"] + 1).alias("start"), size.alias("length")))
        return F.struct((state["at"] + size).alias("at"),
                        F.when(x["type"].isNull() & (size > 0), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.filter("pieces", lambda x: x["type"].isNotNull())
    return pieces.select(
        "conv_id", "turn", F.concat("head", F.array_join("pieces.piece", ""), F.lit(TURN_END)).alias("formatted"),
        F.when(F.col("role") == trained_role, F.aggregate("pieces", start, add, lambda x: x["spans"])).otherwise(none).alias("loss_spans"),
        F.transform(found, lambda x: F.struct(x["type"].alias("type"), x["uri"].alias("uri"), x["n_tokens"].alias("n_tokens"))).alias("attachments"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and trained text of every turn, read from the result of ``format_turns``; attachments stay placeholders."""
    said = F.split_part("formatted", F.lit(TEXT_START), F.lit(2))
    trained = F.transform("loss_spans", lambda x: F.substring(F.col("formatted"), x["start"], x["length"]))
    return formatted.select(
        "conv_id", "turn", unescaped(F.substring(F.split_part("formatted", F.lit(TEXT_START), F.lit(1)), F.lit(len(TURN_START) + 1), F.length("formatted"))).alias("role"),
        unescaped(F.substring(said, F.lit(1), F.length(said) - len(TURN_END))).alias("text"),
        unescaped(F.array_join(trained, "")).alias("trained"), F.length("formatted").alias("n_chars"))


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation a digest of its turns and one of what is trained on, from rows of ``read_turns``.

    Turns count in the order of ``turn``; equal ones are ordered by role and text. A
    conversation passes through one task turn by turn and is never held as a whole.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "trained", "n_chars").mapInArrow(_digests, DIGESTS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split(" ")[0] for x in DIGESTS.split(", ")]
    types = pa.schema([(x, pa.string() if "sha256" in x else pa.int64()) for x in names])
    now, state, done = None, None, []

    def closed() -> tuple:
        n, said, chars, trained, total = state
        return now, n, said.hexdigest(), chars, trained.hexdigest(), total

    for batch in batches:
        for conversation, role, text, learnt, size in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if state is None or conversation != now:
                if state:
                    done.append(closed())
                now, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learnt)
            state[3].update(learnt.encode())
            state[4] += size
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], types)
        done = []
    if state:
        yield pa.RecordBatch.from_pylist([dict(zip(names, closed()))], types)
