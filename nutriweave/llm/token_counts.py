"""Count SentencePiece BPE tokens, vectorizing the merges across words with NumPy."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from nutriweave.llm.batches import (
    as_binary,
    as_ragged,
    code_points,
    lengths_to_offsets,
    make_text_udf,
)

_WORD_START = ord("▁")
# A symbol is either a code point or this offset plus the id of a multi-character piece.
_FIRST_PIECE = 0x110000
_NO_MERGE = 1 << 30
_MAX_LOCKSTEP_LENGTH = 256
_SLICE_BYTES = 2 << 20


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an `n_tokens` column with the token count of `text`, excluding BOS and EOS tokens.

    The model must be BPE with byte fallback. It is loaded on the driver and shipped with the
    tasks. Strings like `<s>` are treated as ordinary text. Rows are counted independently and
    without truncation; a null or empty text has no tokens, and empty input gives an empty result.
    An existing `n_tokens` column is overwritten.
    """
    counter = TokenCounter.load(model_path)
    return docs.withColumn(
        "n_tokens", make_text_udf(counter, "long", _SLICE_BYTES)("text")
    )


@dataclass(frozen=True)
class TokenCounter:
    """Token counter with array-backed merge rules. The last rank marks pairs that do not merge."""

    model: SentencePieceProcessor
    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray
    tokens_per_symbol: np.ndarray
    never_merges: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> TokenCounter:
        model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        }

        def to_symbol(piece: str) -> int:
            return ord(piece) if len(piece) == 1 else _FIRST_PIECE + vocab[piece]

        merges = [
            (
                to_symbol(piece[:split]),
                to_symbol(piece[split:]),
                to_symbol(piece),
                -model.get_score(piece_id),
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if all(
                len(part) == 1 or part in vocab
                for part in (piece[:split], piece[split:])
            )
        ]
        left, right, results, costs = map(np.array, zip(*merges))
        ranks = np.append(np.unique(costs, return_inverse=True)[1], _NO_MERGE)

        # Byte fallback: an out-of-vocabulary character produces one token per UTF-8 byte.
        symbols = np.arange(_FIRST_PIECE + len(model))
        tokens_per_symbol = np.digitize(symbols, [0, 0x80, 0x800, 0x10000]).astype(
            np.uint8
        )
        tokens_per_symbol[[to_symbol(piece) for piece in vocab]] = 1
        never_merges = ~np.isin(symbols, np.concatenate([left, right]))
        counter = cls(
            model,
            pd.Index(left << 32 | right),
            ranks,
            results,
            tokens_per_symbol,
            never_merges,
        )

        validation_texts = [f"{piece}{piece[::-1]}\U0010fffd" for piece in vocab]
        expected = [
            len(tokens) for tokens in model.encode(validation_texts, num_threads=1)
        ]
        if counter(pa.array(validation_texts)).to_pylist() != expected:
            raise ValueError(
                f"{model_path} is not a BPE model of single words with byte fallback"
            )
        return counter

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text.

        Texts are split at boundaries that no merge can cross, and each distinct pre-token is
        merged only once.
        """
        normalized = [self.model.normalize(text) for text in texts.to_pylist()]
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        char_codes = code_points("".join(normalized))
        is_space = char_codes == _WORD_START
        is_unmergeable = self.never_merges.take(char_codes)
        is_boundary = np.zeros(len(char_codes) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_unmergeable[1:] | is_unmergeable[:-1]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pre_tokens = as_binary(char_codes, boundaries).dictionary_encode()
        counts = self._count(*as_ragged(pre_tokens.dictionary, np.uint32))
        cumulative_counts = lengths_to_offsets(
            counts.take(pre_tokens.indices.to_numpy())
        )
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(boundaries, text_offsets)])
        )

    def _count(self, char_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols = char_codes.astype(np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_LOCKSTEP_LENGTH
        counts = np.zeros(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for row in np.flatnonzero(~is_short):
            counts[row] = self._merge_by_heap(
                symbols[offsets[row] : offsets[row + 1]].tolist()
            )
        return counts

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count tokens by merging all sequences of a ragged array in lockstep.

        Each iteration merges the leftmost lowest-rank pair of every sequence. Once a sequence has
        no mergeable pair, its remaining symbols are counted and it is removed from the array.
        """
        counts = np.zeros(len(lengths), np.int64)
        rows = np.arange(len(lengths))
        while len(rows):
            offsets = lengths_to_offsets(lengths)
            merge_ids = self.pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            merge_ids[offsets[1:] - 1] = -1
            rank_keys = self.ranks.take(merge_ids) << 32 | np.arange(len(symbols))
            best_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            has_merge = best_keys >> 32 < _NO_MERGE

            keep_mask = np.repeat(has_merge, lengths)
            cumulative_counts = lengths_to_offsets(
                self.tokens_per_symbol.take(symbols[~keep_mask])
            )
            counts[rows[~has_merge]] = np.diff(
                cumulative_counts[lengths_to_offsets(lengths[~has_merge])]
            )
            positions = best_keys[has_merge] & 0xFFFFFFFF
            symbols[positions] = self.results.take(merge_ids[positions])
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            lengths = lengths[has_merge] - 1
            rows = rows[has_merge]
        return counts

    def _merge_by_heap(self, symbols: list[int | None]) -> int:
        """Count tokens in one long pre-token using a heap; lockstep merging would be quadratic."""
        size = len(symbols)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        heap = []

        def push_pair(left: int) -> None:
            if left >= 0 and (right := next_index[left]) < size:
                pair = symbols[left], symbols[right]
                if (key := pair[0] << 32 | pair[1]) in self.pairs:
                    merge_id = self.pairs.get_loc(key)
                    heapq.heappush(
                        heap, (int(self.ranks[merge_id]), left, right, pair, merge_id)
                    )

        for position in range(size):
            push_pair(position)
        while heap:
            _, left, right, pair, merge_id = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = int(self.results[merge_id]), None
                next_index[left] = next_index[right]
                prev_index[next_index[right]] = left
                push_pair(prev_index[left])
                push_pair(left)
        return self.tokens_per_symbol[
            [symbol for symbol in symbols if symbol is not None]
        ].sum()
