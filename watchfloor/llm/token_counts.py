"""Token counts of documents without materialising token ids.

A byte-level tokenizer first cuts a text into pre-tokens (roughly words) and
never merges across their borders.  Few pre-tokens make up most of a corpus,
so each task counts the pieces of a distinct pre-token once, looks the
number up for every pre-token of its documents and sums per document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from watchfloor.llm.words import utf8

# How a byte-level tokenizer splits text: contractions, words, numbers, marks and white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Distinct pre-tokens that a task remembers before it starts anew.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the tokens of texts for one byte-level tokenizer, given as its JSON description."""

    def __init__(self, description: str) -> None:
        self.tokenizer = Tokenizer.from_str(description)
        added = "|".join(regex.escape(token["content"]) for token in json.loads(description)["added_tokens"])
        self.special = regex.compile(f"({added})") if added else None
        self.pre_tokens = regex.compile(f"{added}|{PRE_TOKEN}" if added else PRE_TOKEN)
        self.pieces: dict[str, int] = {}

    def _split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.pre_tokens.findall(text)
        return [token for part in self.special.split(text) for token in self.pre_tokens.findall(part)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        tokens = [self._split(text) for text in texts]
        distinct = set().union(*tokens)
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        fresh = list(distinct.difference(self.pieces))
        encoded = self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
        self.pieces.update(zip(fresh, map(len, encoded), strict=True))
        return [sum(map(self.pieces.__getitem__, found)) for found in tokens]


def count_tokens(documents: DataFrame, description: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``documents`` needs ``doc_id`` and ``text``; ``description`` is the JSON
    text of a byte-level tokenizer.  Counts equal the lengths of the encoded
    texts without begin, end or padding tokens; added tokens inside a text
    count as one token each.  A NULL text counts as empty and has no tokens.
    Repeated rows get equal counts, and an empty table stays empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core.
        counter = PieceCounter(description)
        for batch in batches:
            _, offsets = utf8(batch["text"])
            counts = np.array(counter.count([text or "" for text in batch["text"].to_pylist()]), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
