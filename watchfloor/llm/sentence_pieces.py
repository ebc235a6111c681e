"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

An encoding is a path through a text whose steps are pieces.  In a byte-pair
model two neighbouring pieces fit (weight 0) if the model splits their joined
text into just these two, and clash (weight minus infinity) otherwise; the
encoding is the one path of weight 0.  That makes it a max-plus scan:

1. A giant text is cut into chunks.  The states at a cut are the pieces that
   may lie across it.  Each chunk gives a matrix of the weights between the
   states at its two cuts.
2. The matrices combine associatively, from both ends, and leave one state at
   every cut.
3. With its two states known, each chunk is traced back by itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from watchfloor.session import stored

CHUNK_CHARS = 1 << 16
SPACE = "▁"
# A state: where the piece across a cut starts and ends, counted from the cut.
State = tuple[int, int]
Matrix = dict[State, set[State]]


class PieceModel:
    """A byte-pair SentencePiece model, given as the bytes of its file."""

    def __init__(self, proto: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=proto)
        p = self.processor
        self.ids = {
            p.id_to_piece(i): i for i in range(p.get_piece_size())
            if not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i))
        }
        self.longest = max(map(len, self.ids))
        self.known: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> tuple[str, ...]:
        """The pieces of a short text: the best-scored neighbours join first, the leftmost of equals."""
        pieces = list(text)
        while True:
            joined = [(-self.processor.get_score(self.ids[a + b]), i)
                      for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)) if a + b in self.ids]
            if not joined:
                return tuple(pieces)
            _, i = min(joined)
            pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]

    def fits(self, piece: str, after: str) -> bool:
        """Whether ``after`` can follow ``piece``; an empty ``piece`` stands for a certain border."""
        key = (piece, after)
        if key not in self.known:
            self.known[key] = self.merge(piece + after) == (key if piece else (after,))
        return self.known[key]

    def walk(self, text: str, before: int, start: int, stop: int) -> dict[int, int]:
        """Where the last piece starts for every place that a path from ``start`` reaches.

        ``text[before:start]`` is the piece before.  Steps begin before ``stop``.
        """
        last = {start: before}
        for place in range(start, stop):
            if place in last:
                piece = text[last[place]:place]
                for end in range(place + 1, min(place + self.longest, len(text)) + 1):
                    after = text[place:end]
                    if (end == place + 1 or after in self.ids) and self.fits(piece, after):
                        last[end] = place
        return last

    def numbers(self, piece: str) -> list[int]:
        """The id of a piece, or of the bytes of an unknown character."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]

    def encode_words(self, text: str) -> list[int]:
        """The ids of a part that starts with a space and ends at a certain border."""
        return self.processor.encode(text[1:].replace(SPACE, " ")) if text else []


def borders(text: str, start: int, stop: int) -> tuple[int, int] | None:
    """The first and last place in a part where a word begins; no piece lies across one."""
    first = start
    while (first := text.find(SPACE, first, stop)) > 0 and text[first - 1] == SPACE:
        first += 1
    last = stop
    while (last := text.rfind(SPACE, start, last)) > 0 and text[last - 1] == SPACE:
        pass
    return (first, last) if first > 0 and last > 0 else None


def transfer(model: PieceModel, text: str, start: int, stop: int, first: bool, final: bool) -> Matrix:
    """The matrix of ``text[start:stop]``; ``text`` also has the characters around that a piece can reach."""
    incoming = [(0, 0)] if first else [
        (a - start, b - start) for a in range(max(0, start - model.longest), start)
        for b in range(start, min(a + model.longest, len(text)) + 1)
        if b - a == 1 or text[a:b] in model.ids
    ]

    def outgoing(last: dict[int, int]) -> set[State]:
        if final:
            return {(0, 0)} if stop in last else set()
        return {(a - stop, b - stop) for b, a in last.items() if a < stop <= b}

    certain = borders(text, start + model.longest, stop)
    if certain is None:
        return {(a, b): outgoing(model.walk(text, start + a, start + b, stop)) for a, b in incoming}
    low, high = certain
    after = outgoing(model.walk(text, high, high, stop))
    return {(a, b): after for a, b in incoming if low in model.walk(text, start + a, start + b, low)}


def combine(one: Matrix, two: Matrix) -> Matrix:
    """The product of two matrices: the states that are joined by a path through both."""
    return {state: set().union(*(two.get(between, ()) for between in reached)) for state, reached in one.items()}


def cut_states(matrices: list[Matrix]) -> list[State]:
    """The one state at every cut, from the start of the text to its end."""
    forward = [{(0, 0)}]
    for matrix in matrices:
        forward.append(combine({(0, 0): forward[-1]}, matrix)[(0, 0)])
    states = [(0, 0)]
    for matrix, reached in zip(reversed(matrices), reversed(forward[:-1]), strict=True):
        (state,) = [s for s in reached if states[-1] in matrix.get(s, ())]
        states.append(state)
    return states[::-1]


def trace(model: PieceModel, text: str, start: int, stop: int, state: State, following: State) -> list[int]:
    """The ids of the pieces that start in ``text[start:stop]``, given the states at its cuts."""
    before, place, end = start + state[0], start + state[1], stop + following[1]

    def back(last: dict[int, int], low: int, high: int) -> list[int]:
        found = []
        while high > low:
            found.append(model.numbers(text[last[high]:high]))
            high = last[high]
        return [number for numbers in reversed(found) for number in numbers]

    certain = borders(text, place, stop) if place < stop else None
    if certain is None:
        return back(model.walk(text, before, place, stop), place, end)
    low, high = certain
    head = back(model.walk(text, before, place, low), place, low)
    return head + model.encode_words(text[low:high]) + back(model.walk(text, high, high, stop), high, end)


def encode_documents(documents: DataFrame, proto: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """All columns of ``documents`` in a struct ``row``, and the ``token_ids`` of its text.

    ``documents`` needs ``text``; ``proto`` is the file of a byte-pair model
    that keeps white space.  The ids equal those of the SentencePiece
    library.  Texts of more than ``chunk_chars`` characters are encoded in
    chunks of that size by several tasks.

    NULL and empty texts have no tokens.  Repeated rows get equal ids; an
    empty table stays empty.
    """
    kind = documents.schema.simpleString()
    rows = documents.selectExpr("struct(*) AS row", "text")
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ids = processor.encode(texts, out_type="numpy", num_threads=1) if texts else []
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([batch["row"], lists], ["row", "token_ids"])

    short = rows.where(~giant).mapInArrow(encode, f"row {kind}, token_ids array<int>")
    long = stored(rows.where(giant).withColumn("key", F.monotonically_increasing_id()), "sentence_pieces")
    ids = _encode_in_chunks(long.select("key", "text"), proto, chunk_chars)
    return short.unionByName(long.join(ids, "key").select("row", "token_ids"))


def _encode_in_chunks(texts: DataFrame, proto: bytes, size: int) -> DataFrame:
    around = PieceModel(proto).longest

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        normal = SentencePieceProcessor(model_proto=proto).normalize
        for batch in batches:
            for key, given in zip(batch["key"], batch["text"], strict=True):
                text = normal(given)
                for start in range(0, len(text), size):
                    low, stop = max(0, start - around), min(start + size, len(text))
                    yield pd.DataFrame({
                        "key": [key], "number": [start // size], "part": [text[low:stop + around]],
                        "start": [start - low], "stop": [stop - low], "final": [stop == len(text)],
                    })

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(proto)
        for batch in batches:
            found = []
            for r in batch.itertuples():
                matrix = transfer(model, r.part, r.start, r.stop, r.number == 0, r.final)
                found.append([[*a, *b] for a, reached in matrix.items() for b in sorted(reached)])
            yield pd.DataFrame({"key": batch["key"], "number": batch["number"], "matrix": found})

    def settle(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("number")
        read = []
        for entries in chunks["matrix"]:
            matrix: Matrix = defaultdict(set)
            for a, b, c, d in entries:
                matrix[(a, b)].add((c, d))
            read.append(matrix)
        states = cut_states(read)
        return pd.DataFrame({
            "key": chunks["key"], "number": chunks["number"],
            "states": [[*a, *b] for a, b in zip(states, states[1:], strict=False)],
        })

    def back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(proto)
        for batch in batches:
            ids = [trace(model, r.part, r.start, r.stop, tuple(r.states[:2]), tuple(r.states[2:])) for r in batch.itertuples()]
            yield pd.DataFrame({"key": batch["key"], "number": batch["number"], "ids": [np.array(i, np.int32) for i in ids]})

    # Spark reads small files together; a fixed number of partitions deals the chunks out to all tasks again.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(texts.mapInPandas(
        cut, "key bigint, number int, part string, start int, stop int, final boolean"
    ), "sentence_pieces").repartition(tasks, "key", "number")
    states = chunks.mapInPandas(matrices, "key bigint, number int, matrix array<array<int>>").groupBy("key").applyInPandas(
        settle, "key bigint, number int, states array<int>")
    traced = chunks.join(states, ["key", "number"]).repartition(tasks, "key", "number").mapInPandas(back, "key bigint, number int, ids array<int>")
    ordered = F.sort_array(F.collect_list(F.struct("number", "ids")))
    return traced.groupBy("key").agg(F.flatten(F.transform(ordered, lambda c: c["ids"])).alias("token_ids"))


def decode_documents(encoded: DataFrame, proto: bytes) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``token_ids``; NULL ids give empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            ids = batch["token_ids"].flatten().to_numpy()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch["token_ids"]), 0).to_numpy())
            texts = [processor.decode(part) if len(part) else "" for part in np.split(ids, ends)[:-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
