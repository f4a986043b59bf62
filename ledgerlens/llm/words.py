"""Tokenisation, word shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerlens.llm.ragged import Ragged, sizes_to_offsets, ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO_64)
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Tokenised texts stored as vocabulary indices. Texts are split on ASCII whitespace, and A-Z is lower-cased."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = pc.dictionary_encode(
            tokens.values if non_empty.all() else tokens.values.filter(non_empty)
        )
        return cls(
            encoded.dictionary,
            Ragged(
                encoded.indices.to_numpy(),
                sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
            ),
        )

    def shingles(self, width: int) -> Ragged:
        """Return a 64-bit hash of each window of `width` words. A shorter text gives one shingle, or none if empty."""
        hashes = hash_strings(self.vocabulary)[self.codes.values]
        n_words = self.codes.sizes
        offsets = self.codes.offsets
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        starts = ranges(offsets[:-1], n_shingles)
        ends = starts + np.repeat(np.minimum(n_words, width), n_shingles)
        # Compute a polynomial rolling hash from prefix sums, so the cost is independent of the width.
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_GOLDEN_RATIO_64, len(hashes)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(_GOLDEN_RATIO_64, -1, 1 << 64), len(hashes))[
            starts
        ]
        return Ragged(
            mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers),
            sizes_to_offsets(n_shingles),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def compute_minhashes(shingles: Ragged, n_hashes: int) -> np.ndarray:
    """Return a matrix of MinHash signatures with `n_hashes` 32-bit values per row.

    The probability that two rows match at a given position equals their Jaccard similarity.
    """
    hashes = (shingles.values >> 32).astype(np.uint32)
    multipliers = mix64(np.arange(n_hashes)).astype(np.uint32) | 1
    return np.column_stack(
        [
            shingles.with_values(hashes * m).reduce(np.minimum, np.uint32)
            for m in multipliers
        ]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
