import os

import pytest
import sentencepiece
import tokenizers
from samples import corpus, frame

from ingestkit.llm import sentencepieces, tokencounts

ODD = ["it's 's !'s we'll 'll've 'S don't'", "a\n\n b \n c\t\td  ", "x<|endoftext|>y <|endoftext|><|endoftext|>", "日本 😀😀  é",
       "▁▁a ▁", "'re're ''s", "<s> <0x0A> </s>", "a\x1cb\x85c\xa0d　", "12 3½ ²"]


@pytest.fixture(scope="module")
def rows():
    return corpus(2) + [(1000 + i, x, None) for i, x in enumerate(ODD)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_counts_match_the_library(spark, rows, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows}
    got = tokencounts.count_tokens(frame(spark, rows), path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want


def test_ids_match_the_library_and_decode_to_the_text(spark, rows, folder):
    path = f"{folder}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepieces.encode_texts(frame(spark, rows), path)
    got = {r.doc_id: r for r in encoded.collect()}
    assert {i: r.ids for i, r in got.items()} == {i: library.encode(t or "") for i, t, _ in rows}
    assert {i for i, r in got.items() if not r.round_trip} == {i for i, t, _ in rows if "▁" in (t or "")}
    decoded = {r.doc_id: r.text for r in sentencepieces.decode_texts(encoded, path).collect()}
    assert decoded == {i: (t or "").replace("▁", " ") for i, t, _ in rows}
