"""Compute shingle sets and b-bit MinHash signatures for the texts within a single task.

Based on Li and König, "b-bit minwise hashing" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from nutriweave.llm.batches import (
    lengths_to_offsets,
    run_starts,
    mix_bits64,
    iter_slices,
)

PERMUTATIONS = 192
SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"

# False negative rate allowed for LSH banding, or the estimate, on a pair exactly at the threshold.
_MISS_PROBABILITY = 1e-6
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class BitMinHash:
    """Finds texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each shingle spans `shingle_words`
    words; a shorter text forms a single shingle. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 2

    def __post_init__(self):
        if self.shingle_words < 1 or self.bits < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "words and bits must be positive, and the threshold from 0.1 to 1"
            )

    @cached_property
    def rows_per_band(self) -> int:
        """The largest LSH band size within the false negative limit, to minimise candidate pairs."""
        return max(
            rows
            for rows in range(1, PERMUTATIONS + 1)
            if (1 - self.threshold**rows) ** (PERMUTATIONS // rows) <= _MISS_PROBABILITY
        )

    @cached_property
    def lowest_plausible(self) -> float:
        """A lower bound on the similarity estimate for a pair at the threshold.

        The estimate falls below this bound with probability at most `_MISS_PROBABILITY`.
        """
        p_collision, n = 0.5**self.bits, PERMUTATIONS
        p_match = p_collision + (1 - p_collision) * self.threshold
        cdf = accumulate(
            comb(n, k) * p_match**k * (1 - p_match) ** (n - k) for k in range(n + 1)
        )
        min_matches = next(
            k for k, probability in enumerate(cdf) if probability > _MISS_PROBABILITY
        )
        return ((min_matches - 0.5) / n - p_collision) / (1 - p_collision)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        tokens = pc.ascii_split_whitespace(trimmed)
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        shingles = word_hashes
        for offset in range(1, self.shingle_words):
            shingles = mix_bits64(shingles[:-1]) + word_hashes[offset:]

        sets = []
        blank_mask = pc.equal(trimmed, "").to_pylist()
        for is_blank, (start, stop) in zip(
            blank_mask, pairwise(tokens.offsets.to_pylist())
        ):
            if stop - start < self.shingle_words:
                text_shingles = np.array(
                    [xxh3_64_intdigest(word_hashes[start:stop].tobytes())], np.uint64
                )
            else:
                text_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
            sets.append(
                text_shingles[:0]
                if is_blank
                else text_shingles[run_starts(text_shingles)]
            )
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        signed = [shingles.view(np.int64) for shingles in self.shingle_sets(texts)]
        return pa.array(signed, pa.list_(pa.int64()))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct for each text.

        It contains the shingle set's size and digest, the packed signature and the LSH band keys.
        """
        sets = self.shingle_sets(texts)
        permutation_ids = np.arange(PERMUTATIONS, dtype=np.uint64)
        multipliers = mix_bits64(permutation_ids + 1).astype(np.uint32)[:, None] | 1
        minhashes = np.full((len(sets), PERMUTATIONS), 0xFFFFFFFF, np.uint32)
        for text_minhashes, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                odd_hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(
                    text_minhashes,
                    (multipliers * odd_hashes).min(axis=1),
                    out=text_minhashes,
                )
        # Mix the bits first, since a product's low bits depend only on the low bits of its factors.
        minhashes = mix_bits64(minhashes | permutation_ids << 32)

        bit_planes = [
            np.packbits((minhashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        num_bands = PERMUTATIONS // self.rows_per_band
        banded = minhashes[:, : num_bands * self.rows_per_band].reshape(
            -1, self.rows_per_band
        )
        band_keys = banded.sum(axis=1).view(np.int64)
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets]),
            "digest": pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            "signature": pa.array(
                [packed.tobytes() for packed in np.hstack(bit_planes)]
            ),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * num_bands, band_keys
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def estimates(self, signatures: list[bytes]) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from signatures, correcting for b-bit collisions."""
        shape = len(signatures), self.bits, PERMUTATIONS // 64
        packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(shape)
        mismatches = np.zeros((len(packed), len(packed)), np.uint16)
        for bit_planes in packed.T:
            differences = np.bitwise_or.reduce(
                bit_planes[:, :, None] ^ bit_planes[:, None, :]
            )
            mismatches += np.bitwise_count(differences)
        p_collision = 0.5**self.bits
        return (1 - mismatches / PERMUTATIONS - p_collision) / (1 - p_collision)

    def confirmed(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

        Intersection sizes come from multiplying a binary incidence matrix by its transpose. It
        covers only shingles shared by multiple texts, so only off-diagonal results are meaningful.
        """
        sets = [
            shingles
            for batch in iter_slices(texts)
            for shingles in self.shingle_sets(batch)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = shingles.argsort(kind="stable")
        is_first = run_starts(shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
        columns = lengths_to_offsets(is_first[is_shared])[1:]

        intersections = np.zeros((len(sets), len(sets)), np.int64)
        batch_starts = np.flatnonzero(run_starts(columns // _SHINGLE_BATCH_SIZE))
        for start, stop in pairwise([*batch_starts, len(columns)]):
            incidence = np.zeros((len(sets), _SHINGLE_BATCH_SIZE), np.float32)
            incidence[rows[start:stop], columns[start:stop] % _SHINGLE_BATCH_SIZE] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ratio.denominator * intersections >= ratio.numerator * (
            sizes[:, None] + sizes - intersections
        )
