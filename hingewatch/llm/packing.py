"""Packing of tokenized examples into training sequences of one length.

Vector bin packing: a sequence has room for so many tokens, segments and
loss-bearing tokens. The next example is the one whose needs point most in the
direction of the room left, by their dot product, so that no limit is used up
long before the others. When no example fits whole, one is cut to fill the rest.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.tokens import WordTokenizer
from hingewatch.llm.words import row_groups

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Examples from which a task chooses the next.
IN_VIEW = 256


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most. Unless they are lowered, the other limits
    never end a sequence before its tokens do."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


def pack(examples: Iterable[tuple[object, int, int]], limits: Limits) -> Iterator[list[tuple[object, int, int]]]:
    """Sequences as lists of (example, start, length).

    ``examples`` are (example, tokens, prompt): all tokens after the first
    ``prompt`` bear loss. Every token lands in exactly one sequence. Sequences
    are full unless another limit is reached first; the last few, which too few
    tokens are left to fill, hold a power of two.
    """
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    coming, open_, needs = (e for e in examples if e[1]), [], np.zeros((IN_VIEW, 3), np.int64)
    waiting: deque[tuple[object, int, int]] = deque()

    def refill() -> None:
        while len(open_) < IN_VIEW:
            example = waiting.popleft() if waiting else next(coming, None)
            if example is None:
                break
            needs[len(open_)] = example[1], 1, max(0, example[1] - example[2])
            open_.append([example[0], 0])

    def tokens_ahead() -> int:
        """Tokens still to be packed, or at least enough for a sequence."""
        ahead = int(needs[: len(open_), 0].sum()) + sum(e[1] for e in waiting)
        while ahead < limits.tokens and (example := next(coming, None)):
            waiting.append(example)
            ahead += example[1]
        return ahead

    def take(at: int, length: int) -> tuple[object, int, int]:
        example, start = open_[at]
        if length == needs[at, 0]:
            open_[at] = open_[-1]
            needs[at] = needs[len(open_) - 1]
            open_.pop()
        else:
            prompt = needs[at, 0] - needs[at, 2]
            needs[at] = needs[at, 0] - length, 1, needs[at, 2] - max(0, length - prompt)
            open_[at][1] += length
        return example, start, length

    refill()
    while open_:
        left, sequence = room.copy(), []
        ahead = tokens_ahead()
        if ahead < limits.tokens:
            left[0] = 1 << (ahead.bit_length() - 1)
        while open_ and left.min() > 0:
            view = needs[: len(open_)]
            match = (view / room) @ (left / room)
            fits = (view <= left).all(axis=1)
            if left[1] > 1 and fits.any():
                at = int(np.where(fits, match, -1).argmax())
            else:
                at = int(match.argmax())
            tokens, _, loss = map(int, needs[at])
            length = min(tokens, int(left[0]), tokens - loss + int(left[2]))
            left -= (length, 1, max(0, length - (tokens - loss)))
            sequence.append(take(at, length))
            refill()
        yield sequence


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, end_id: int = 2,
                   limits: Limits = Limits(), prompt_column: str | None = None) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and pack all of them.

    Returns a row for each piece: doc_id, start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and its
    offset there. Null and empty texts are just ``end_id``. ``prompt_column``
    names how many leading tokens bear no loss (null: none); without it all do.
    Null and repeated doc_ids are packed like any other. Other columns are
    ignored. Each task packs the rows it reads and holds a few hundred of them.

    ``tokenizer_path`` defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)

        def examples() -> Iterator[tuple[object, int, int]]:
            for rows in row_groups(batches):
                for doc_id, data, prompt in rows:
                    ids = tokenizer.ids(data or b"") + end
                    yield (doc_id, ids), len(ids) // 4, min(max(0, prompt or 0), len(ids) // 4)

        number, out = TaskContext.get().partitionId() << 32, []
        for sequence in pack(examples(), limits):
            offset = 0
            for (doc_id, ids), start, length in sequence:
                piece = ids[4 * start : 4 * (start + length)]
                out.append((doc_id, start, length, piece, len(ids) // 4, number, offset))
                offset += length
            number += 1
            if len(out) > 500:
                yield batch(out)
                out = []
        if out:
            yield batch(out)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)

    names = [c.split()[0] for c in PIECES.split(", ")]
    prompt = F.col(prompt_column) if prompt_column else F.lit(0)
    return documents.select("doc_id", F.col("text").cast("binary").alias("data"),
                            prompt.cast("long").alias("prompt")).mapInArrow(run, PIECES)
