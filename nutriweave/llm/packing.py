"""Pack tokenized documents into training sequences by the sum-of-squares rule.

After Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing" (2006).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriweave.llm.batches import map_batches, iter_slices
from nutriweave.llm.token_ids import WordEncoder

_ID_BYTES = 4
_MAX_OPEN_WINDOWS = 8192
_INTEGER_COLUMNS = (
    "doc_id",
    "doc_number",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """Consecutive ids of a document. `document` holds what the result says about all of it."""

    document: tuple
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return Piece(self.document, self.start + start, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int,
    end_id: int,
    max_padding: int = 32,
) -> DataFrame:
    """Tokenize `text`, close each document with `end_id` and pack it into sequences of `length`.

    Returns one row for each piece: `doc_id`, `doc_number` (unique to the input row), `doc_tokens`,
    `start` (within the document), `length`, `sequence_id`, `offset` (within the sequence, gapless
    from 0) and `ids`, as little-endian unsigned 32-bit numbers. Sequence ids are not consecutive.

    Each partition is packed as it streams through its task, so nothing is shuffled. Its rows are
    taken in a fixed, scrambled order: a retried task gives the same result, and repeats of a
    document do not arrive together. A document that is too long fills whole sequences first. What
    remains is placed whole, and is cut only if the partition ends with sequences that lack more
    than `max_padding` ids; just one of them is left so.

    A null or empty text is a document of `end_id` alone. Repeated rows are each packed, a null id
    is passed on, other columns are ignored, and an empty table gives no pieces. The tokenizer's
    file is read here and sent along with the tasks.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        windows = fill_windows(
            _tokenize(batches, definition, end_id), length, max_padding
        )
        return _iter_piece_rows(windows, first_id=TaskContext.get().partitionId() << 33)

    scrambled = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("doc_number", F.monotonically_increasing_id())
        .sortWithinPartitions(F.xxhash64("doc_number"))
    )
    return map_batches(scrambled, pack, _SCHEMA)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """One row for each sequence: its `n_tokens`, its pieces' `offsets`, and its padded `ids`."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    joined = F.aggregate(
        "pieces.ids", F.lit(b""), lambda ids, more: F.concat(ids, more)
    )
    padded = F.rpad(
        joined, length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def fill_windows(
    documents: Iterable[Piece], length: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Place the documents as they come, and yield each window's pieces once it is finished."""
    at_level = [[] for _ in range(length)]
    counts = np.zeros(length, np.int32)
    for document in documents:
        for start in range(0, document.length, length):
            piece = document.part(start, start + length)
            level = find_best_fill_level(counts, piece.length)
            window = []
            if level:
                window = at_level[level].pop()
                counts[level] -= 1
            window.append(piece)
            level += piece.length
            if level == length:
                yield window
            else:
                at_level[level].append(window)
                counts[level] += 1
        if counts.sum() >= _MAX_OPEN_WINDOWS:
            yield from _flush_open_windows(
                chain.from_iterable(at_level), length, max_padding
            )
            at_level = [[] for _ in range(length)]
            counts = np.zeros_like(counts)
    yield from _flush_open_windows(chain.from_iterable(at_level), length, max_padding)


def find_best_fill_level(counts: np.ndarray, size: int) -> int:
    """The fill level at which `size` more ids leave the least sum of squared `counts`.

    `counts` has the number of partly filled windows at each level. Level 0 stands for a new
    window, and a window that gets full is no longer counted. Ties go to the fullest window.
    """
    candidates = counts[: len(counts) - size + 1]
    change = np.where(candidates > 0, 1 - 2 * candidates, 4 * _MAX_OPEN_WINDOWS)
    change[0] = 0
    change[:-1] += 2 * counts[size:] + 1
    return len(change) - 1 - int(change[::-1].argmin())


def _flush_open_windows(
    emptiest_first: Iterable[list[Piece]], length: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Finish the open windows: the emptiest ones are cut up to close the gaps of the fullest."""
    windows = deque(emptiest_first)
    while windows:
        window = windows.pop()
        gap = length - sum(piece.length for piece in window)
        while gap > max_padding and windows:
            piece = windows[0].pop()
            if piece.length > gap:
                windows[0].append(piece.part(gap, piece.length))
            elif not windows[0]:
                windows.popleft()
            window.append(piece.part(0, gap))
            gap -= window[-1].length
        yield window


def _tokenize(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[Piece]:
    encoder = None
    end = end_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        encoder = encoder or WordEncoder(definition)
        encoded = chain.from_iterable(map(encoder.encode, iter_slices(batch["text"])))
        names = zip(batch["doc_id"].to_pylist(), batch["doc_number"].to_pylist())
        for name, ids in zip(names, encoded):
            yield Piece((*name, len(ids) // _ID_BYTES + 1), 0, ids + end)


def _iter_piece_rows(windows: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for piece in window:
            yield *piece.document, piece.start, piece.length, sequence_id, offset, piece.ids
            offset += piece.length
