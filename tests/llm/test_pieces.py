"""Encoding against the SentencePiece library with the same vocabulary file."""

import os
import random

import pytest
import sentencepiece

from carelake.llm import pieces as encoding
from carelake.llm.pieces import MODEL, Encoder, Pieces, decoded_documents, encoded_documents

ODD = ["", " ", "  two  blanks ", "a", "é漢字𐍈", "tab\there\n\nnew", "x" * 300, "١٢٣ ñandú", "\x00\x7f", "   "]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def test_same_ids_as_the_library(pieces, library):
    rng = random.Random(4)
    letters = "abcdeeilnorstuüß éñ ,.A1"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(2000)]
    texts += [" " * k + "the" * (k % 2) for k in range(70)]
    encoder = Encoder(pieces)
    ids, starts = encoder.encode(texts)
    for text, low, high in zip(texts, starts[:-1], starts[1:], strict=True):
        assert ids[low:high].tolist() == library.encode(text), text
        assert pieces.decode(ids[low:high].tolist()) == text


def test_same_ids_after_forgetting(pieces, library, monkeypatch):
    """Words are forgotten after every call, and nearly all pairs share a place with others."""
    monkeypatch.setattr(encoding, "REMEMBERED", 0)
    monkeypatch.setattr(encoding, "PAIR_PLACE", encoding.np.uint64(60))
    rng, encoder = random.Random(5), Encoder(pieces)
    for _ in range(30):
        text = "".join(rng.choices("abcdeeilnorstuu é.", k=2000))
        assert encoder.encode([text])[0].tolist() == library.encode(text)
    assert len(encoder.tested.pairs) == 16


def test_whole_documents_as_the_library(spark, pieces, library):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = {r["doc_id"]: r["token_ids"] for r in encoded_documents(documents, pieces).collect()}
    assert found == {r["doc_id"]: library.encode(r["text"] or "") for r in documents.collect()}


def test_documents_round_trip(spark, pieces):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(50, None, "x"), (None, "a", None), (1, " ", "x"), (60, "a▁b", "x")]
    rows.append((70, "long text " * 30_000, None))
    encoded = encoded_documents(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), pieces)
    assert {r["doc_id"] for r in encoded.where("not round_trip").collect()} == {60}
    texts = sorted(((r["doc_id"] or -1), r["text"]) for r in decoded_documents(encoded, pieces).collect())
    assert texts == sorted((i or -1, (t or "").replace("▁", " ")) for i, t, _ in rows)
    assert encoded_documents(spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0
