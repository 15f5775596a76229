"""Shingling, MinHash signatures, LSH banding and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit for each MinHash sample.
Samples shared by two texts cancel in the XOR of their sketches, so its population count reflects
only the samples that differ. This makes the sketch compact and most accurate at high similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    is_run_start,
    tokenize_words,
)

_SHINGLES_PER_BATCH = 256

# False negative bounds for a pair exactly at the threshold: the probability that it shares no LSH
# band, and the estimation error, in standard deviations, needed for the sketch filter to reject it.
# More similar pairs are far less likely to be missed.
_BAND_MISS_PROBABILITY = 1e-6
_SKETCH_DEVIATIONS = 5.5
_PREFERRED_BANDS = 48


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, Jaccard threshold, and signature and sketch sizes for near-duplicate search."""

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 512
    sketch_bits: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Need a word per shingle, a threshold in (0, 1] and bits in 64s."
            )
        if math.prod(self.banding) > self.samples:
            raise ValueError("A threshold this low needs more samples.")

    @property
    def banding(self) -> tuple[int, int]:
        """The LSH ``(bands, rows per band)``, maximizing rows per band within the band budget."""

        def required_bands(rows: int) -> int:
            miss_probability = max(1 - self.threshold**rows, _BAND_MISS_PROBABILITY)
            return math.ceil(
                math.log(_BAND_MISS_PROBABILITY) / math.log(miss_probability)
            )

        rows = 1
        while required_bands(rows + 1) <= min(
            _PREFERRED_BANDS, self.samples // (rows + 1)
        ):
            rows += 1
        return required_bands(rows), rows

    @property
    def max_sketch_distance(self) -> int:
        """The largest Hamming distance expected between the sketches of two near-duplicates."""
        flips = 2 * self.samples * (1 - self.threshold)
        decay = math.exp(-2 * flips / self.sketch_bits)
        parity_variance = self.sketch_bits / 4 * (1 - decay**2) - flips * decay**2
        sampling_variance = decay**2 * 2 * flips * self.threshold
        margin = _SKETCH_DEVIATIONS * math.sqrt(parity_variance + sampling_variance)
        return math.ceil(self.sketch_bits / 2 * (1 - decay) + margin)

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from each sketch Hamming distance."""
        decay = np.maximum(1 - 2 * distances / self.sketch_bits, np.finfo(float).tiny)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(decay), 0.0
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so rounding can't reject a pair on the boundary."""
        return Fraction(self.threshold).limit_denominator()


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_words`` words yields a single shingle.
    """
    words = tokenize_words(texts)
    starts = lengths_to_offsets(words.per_row + shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], words.per_row)] = _hash_words(words.vocabulary)[
        words.codes
    ]
    factors = splitmix64(np.arange(shingle_words)) | np.uint64(1)
    hashes = splitmix64(
        sum(padded[i:][: starts[-1]] * factor for i, factor in enumerate(factors))
    )
    counts = np.maximum(words.per_row - shingle_words + 1, words.per_row > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    """Return whether two non-empty shingle sets have Jaccard similarity >= ``threshold``."""
    overlap = int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def compute_signatures(
    shingle_sets: list[np.ndarray], likeness: SimilaritySettings
) -> np.ndarray:
    """Return one MinHash signature row per shingle set, using multiplicative permutations."""
    random_values = np.random.default_rng(likeness.seed).integers(
        2**32, size=likeness.samples
    )
    factors = random_values.astype(np.uint32) | np.uint32(1)
    signatures = np.full(
        (len(shingle_sets), likeness.samples), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        values = shingles.astype(np.uint32) | np.uint32(1)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH, None] * factors
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def compute_band_keys(
    signatures: np.ndarray, likeness: SimilaritySettings
) -> np.ndarray:
    """Return a 64-bit LSH bucket key for each band of each signature."""
    bands, rows = likeness.banding
    hashes = _hash_with_permutation_index(signatures[:, : bands * rows])
    return hashes.reshape(len(signatures), bands, rows).sum(axis=2).view(np.int64)


def compute_odd_sketches(
    signatures: np.ndarray, likeness: SimilaritySettings
) -> np.ndarray:
    """Return each signature's odd sketch, a parity bitmap packed into 64-bit words."""
    bits = likeness.sketch_bits
    bit_indices = (_hash_with_permutation_index(signatures) % np.uint64(bits)).astype(
        np.int64
    )
    bit_indices += np.arange(len(signatures))[:, None] * bits
    parities = np.bincount(bit_indices.ravel(), minlength=len(signatures) * bits) & 1
    return (
        np.packbits(parities.astype(np.uint8))
        .view(np.uint64)
        .reshape(len(signatures), bits // 64)
    )


def hamming_distances(sketches: np.ndarray, query_sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each sketch to ``query_sketch``."""
    return np.bitwise_count(sketches ^ query_sketch).sum(axis=1, dtype=np.int32)


def _hash_with_permutation_index(signatures: np.ndarray) -> np.ndarray:
    """Hash each MinHash sample together with its permutation index."""
    return splitmix64(
        np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32) | signatures
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute tabulation hashes by summing one pseudorandom value per (position, byte) pair."""
    data, offsets = to_byte_buffer(words)
    terms = splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data)
    return splitmix64(np.add.reduceat(terms, offsets[:-1]))
