"""Encoding in chunks against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from watchfloor.llm.sentence_pieces import (
    PieceModel, cut_states, decode_documents, encode_documents, trace, transfer,
)
from watchfloor.llm.session import prepare

PARTS = [" ", "  ", "                    ", "\n", "\t", "the", "ing", "ation", "aaaa", "é", "中文", "🙂", "1234", "!!", "über", "x"]


@pytest.fixture(scope="module")
def proto() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def in_chunks(model: PieceModel, text: str, size: int) -> list[int]:
    normal = model.processor.normalize(text)
    cuts = [*range(0, len(normal), size), len(normal)]
    parts = list(zip(cuts, cuts[1:], strict=False))
    states = cut_states([transfer(model, normal, a, b, a == 0, b == len(normal)) for a, b in parts])
    return [i for (a, b), s, t in zip(parts, states, states[1:], strict=False) for i in trace(model, normal, a, b, s, t)]


@pytest.mark.parametrize("size", [1, 3, 17, 40, 100])
def test_chunks_equal_the_library(proto, size):
    model, rng = PieceModel(proto), random.Random(size)
    for _ in range(60):
        parts = rng.sample(PARTS, k=rng.randint(1, len(PARTS)))
        text = "".join(rng.choices(parts, k=rng.randint(1, 60)))
        assert in_chunks(model, text, size) == model.processor.encode(text), repr(text)


def test_round_trip(spark, proto):
    prepare(spark)
    rng = random.Random(9)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 400))) for _ in range(80)] + [None, "", " ", "b" * 5000, "same " * 900, "same " * 900]
    rows = [(i if i % 7 else None, text, i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids long").repartition(3)
    found = decode_documents(encode_documents(documents, proto, chunk_chars=300), proto).collect()
    library = SentencePieceProcessor(model_proto=proto)
    assert sorted(r["row"].token_ids for r in found) == list(range(len(rows)))
    for r in found:
        assert r.token_ids == library.encode(r["row"].text or "")
        assert r.decoded == (r["row"].text or "")
    assert encode_documents(documents.limit(0), proto).collect() == []
