"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance" (2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.llm.batches import code_points, run_starts, mix_bits64, make_text_udf
from nutriweave.llm.frames import let

_ENTRY_BYTES = 4
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """Compute fingerprints of `entries` hashes, each over `tuple_size` k-mers of `k` code points.

    Each k-mer is tagged with its occurrence index, so repeated k-mers are distinct. Each entry
    selects the smallest k-mers under its own permutation and hashes them in text order, so two
    texts match on an entry only if they contain those k-mers in the same order.
    """

    k: int = 8
    tuple_size: int = 2
    entries: int = 64
    seed: int = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.of_text, texts.to_pylist()), pa.binary(), size=len(texts)
        )

    def of_text(self, text: str) -> bytes:
        """Fingerprint one text. Permutations are rotations of a hash ring, so they share a sort."""
        kmers = self._kmer_hashes(text)
        positions = np.arange(len(kmers), dtype=np.uint64)
        by_kmer = np.sort(kmers | positions)
        sorted_kmers = by_kmer & ~_POSITION_MASK
        occurrences = positions - np.maximum.accumulate(
            positions * run_starts(sorted_kmers)
        )
        ring = np.sort(
            mix_bits64(sorted_kmers | occurrences) & ~_POSITION_MASK
            | by_kmer & _POSITION_MASK
        )

        ring_offsets = (
            np.arange(self.entries, dtype=np.uint64) * ((2**32 - 1) // self.entries)
            << 32
        )
        min_indices = np.searchsorted(ring, ring_offsets)[:, None] + np.arange(
            self.tuple_size
        )
        selected_positions = np.sort(
            ring.take(min_indices, mode="wrap") & _POSITION_MASK, axis=1
        )
        hashes = ring_offsets
        for selected_kmers in kmers[selected_positions].T:
            hashes = mix_bits64(hashes + selected_kmers)
        return hashes.astype("<u4").tobytes()

    def _kmer_hashes(self, text: str) -> np.ndarray:
        """Return the hash of the k-mer ending at each position, stored in the high 32 bits.

        The text is left-padded so that empty texts and texts shorter than `k` still have k-mers.
        """
        padded_points = np.concatenate(
            [np.zeros(self.k, np.uint64), code_points(text) + 1]
        )
        hashes = np.full(max(len(text), 1), self.seed, np.uint64)
        for lag in range(self.k):
            stop = len(padded_points) - lag
            hashes += padded_points[stop - len(hashes) : stop]
            hashes *= _ODD_MULTIPLIER
        return hashes & ~_POSITION_MASK


def add_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a binary fingerprint of each full text as `output_col`, replacing it if it exists.

    The fingerprint depends only on the text. Null is treated as the empty string, which has its
    own fingerprint. An empty input produces an empty output.
    """
    return docs.withColumn(output_col, make_text_udf(method, "binary")(text_col))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint entries (0 to 1), or null if either is null."""

    def split_entries(fingerprint: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(fingerprint), F.lit(_ENTRY_BYTES))
        return F.transform(
            starts, lambda start: F.substr(fingerprint, start, F.lit(_ENTRY_BYTES))
        )

    matches = F.zip_with(
        let(left, split_entries), let(right, split_entries), lambda x, y: x == y
    )
    match_count = F.aggregate(
        matches, F.lit(0), lambda acc, is_match: acc + is_match.cast("int")
    )
    return match_count * _ENTRY_BYTES / F.length(left)
