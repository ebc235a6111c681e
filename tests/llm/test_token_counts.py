"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random
from pathlib import Path

from tokenizers import Tokenizer

from watchfloor.llm.session import prepare
from watchfloor.llm.token_counts import count_tokens

PARTS = [" ", "  ", "\n", "\t", "\xa0", "a", "Word", "é", "12", "'s", "'", "<|endoftext|>", "<|endo", "!?", "中", "🙂", "　"]


def test_counts_equal_the_tokenizer(spark):
    prepare(spark)
    description = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", "x" * 20_000, "word " * 20_000, "same", "same"]
    rows = [(i if i % 50 else None, text, i) for i, text in enumerate(texts)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens long"), description).collect()
    encoded = Tokenizer.from_str(description).encode_batch([t or "" for t in texts], add_special_tokens=False)
    expected = [(r[0], len((r[1] or "").encode()), len(e.ids), len(e.ids) > 512) for r, e in zip(rows, encoded, strict=True)]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, expected))
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), description).collect() == []
