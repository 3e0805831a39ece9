"""Short licence notices in documents, found with a bounded number of typing errors.

A notice may differ from its usual wording by a few edits. If a phrase with at
most k edits occurs, one of its k + 1 parts occurs unchanged; so exact searches
for the parts give the candidates, and the ``regex`` library's bounded-error
matching confirms each one and gives its span and edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ingestkit.llm import arrays


class Notice(NamedTuple):
    """A phrase of lower-case words joined by single spaces, its label, and how many edits it may hold.

    With no edits, the phrase's words must stand there as whole words.
    """

    phrase: str
    label: str
    edits: int = 0


#: Phrases that name a licence by themselves and must stand there exactly.
PLAIN_NOTICES = (Notice("cc by", "cc-by"), Notice("general public license", "gpl"), Notice("all rights reserved", "reserved"))
#: Usual wordings of notices; about one character in twelve may differ.
USUAL_NOTICES = (
    Notice("licensed under the apache license", "apache", 3),
    Notice("released under the mit license", "mit", 2),
    Notice("permission is hereby granted free of charge", "mit", 3),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("licensed under the gnu general public license", "gpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("licensed under a creative commons", "cc", 2),
    Notice("licensed under cc by nc", "cc-by-nc", 1),
    Notice("all rights reserved", "reserved", 1),
)

SPAN = T.StructType([T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
                     T.StructField("last_word", T.LongType()), T.StructField("edits", T.IntegerType()),
                     T.StructField("similarity", T.DoubleType())])
#: Turns a text's bytes into lower-case words separated by blanks.
AS_WORDS = bytes(np.where(arrays.LETTERS_AND_DIGITS[arrays.LOWER], arrays.LOWER, 0x20).astype(np.uint8))


class Search:
    """A notice made ready for searching."""

    def __init__(self, notice: Notice):
        self.notice, phrase = notice, notice.phrase.encode()
        self.length = len(phrase)
        if notice.edits:
            cuts = [self.length * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            self.seeds = [(phrase[a:b], a) for a, b in zip(cuts, cuts[1:])]
            self.pattern = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(phrase), notice.edits))
        else:
            self.seeds = [(b" %s " % phrase, -1)]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and edits of each place; ``text`` has a blank on either side. Places with edits don't overlap."""
        starts = []
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                starts.append(at - offset)
                at = text.find(seed, at + 1)
        if not self.notice.edits:
            return [(at, at + self.length, 0) for at in starts]
        found, done, edits = [], 0, self.notice.edits
        for at in sorted(set(starts)):
            if at + self.length > done and (hit := self.pattern.search(text, max(done, at - edits), at + self.length + edits)):
                found.append((*hit.span(), sum(hit.fuzzy_counts)))
                done = hit.end()
        return found


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PLAIN_NOTICES + USUAL_NOTICES,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of a notice in each whole text: the key, ``n_words`` and the array ``notices``.

    Words are runs of letters, digits and non-ASCII characters; ``first_word``
    and ``last_word`` of a place count from 0, ``similarity`` is the share of
    characters that are as in the phrase. One row per input row; a null or
    empty text has no words and an empty array.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("notices", T.ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                               ("edits", pa.int32()), ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(x) for x in notices]
        for batch in arrays.blocks(batches, text):
            part = arrays.texts(batch.column(text))
            whole, counts, found = part.data.tobytes().translate(AS_WORDS), [], []
            for a, b in zip(part.bounds, part.bounds[1:]):
                split = whole[a:b].split()
                counts.append(len(split))
                line, places, blanks = b" %s " % b" ".join(split), [], None
                for search in searches:
                    for start, end, edits in search.spans(line):
                        if blanks is None:
                            blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
                        # A place with edits may begin or end at the blank beside a word.
                        start, end = start + (line[start] == 0x20), end - (line[end - 1] == 0x20)
                        first, last = np.searchsorted(blanks, [start, end - 1]) - 1
                        places.append({"label": search.notice.label, "first_word": int(first), "last_word": int(last),
                                       "edits": edits, "similarity": max(0.0, 1 - edits / search.length)})
                found.append(places)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
