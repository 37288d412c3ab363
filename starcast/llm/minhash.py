"""Word shingling, MinHash signatures and sequential signature comparison.

Texts are UTF-8 bytes, so `lower` only affects A-Z and `split` only splits on ASCII whitespace.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

from starcast.llm.arrays import HASH_MULTIPLIER, distinct

# Signatures store 16 bits of each minimum hash. Collisions can only add candidates.
SIGNATURE_DTYPE = np.dtype("<u2")

# Permute shingles in small batches so the intermediate products fit in the CPU cache.
_SHINGLES_PER_BATCH = 128


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate text detection.

    Texts are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `threshold`. A pair with similarity s shares no band with probability
    (1 - s ** band_slots) ** bands: by default 2e-5 at 0.75 and 1e-7 at 0.8. Signatures are compared
    `batch_slots` slots at a time, and a pair is pruned once the posterior probability that it meets
    the threshold falls below `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    band_slots: int = 5
    batch_slots: int = 40
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set. Words too few for a full shingle form one shorter shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def is_linked(self, first: set, second: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(first & second)
        return (
            overlap > 0
            and overlap / (len(first) + len(second) - overlap) >= self.threshold
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the shingle set as sorted 64-bit hashes."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = (hashes[:-1] * HASH_MULTIPLIER) ^ word_hashes[offset:]
        return distinct(hashes ^ (hashes >> 32))

    def signature(self, hashes: np.ndarray) -> bytes:
        """Compute the MinHash signature: the minimum hash under each of `slots` permutations."""
        values = hashes.astype(np.uint32)[:, None]
        min_hashes = np.full(self.slots, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(SIGNATURE_DTYPE).tobytes()

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Deserialise signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), SIGNATURE_DTYPE).reshape(
            -1, self.slots
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (`left`, `right`) row index pairs that pass the test after every slot batch.

        Implements BayesLSH-Lite pruning (Satuluri and Parthasarathy, VLDB 2012).
        """
        matches = np.zeros(len(left), np.int64)
        for start, min_matches in self.matches_needed.items():
            batch = signatures[:, start : start + self.batch_slots]
            matches += (batch[left] == batch[right]).sum(axis=1)
            passed = matches >= min_matches
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
        return left, right

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """Map each batch's start slot to the cumulative matches required after that batch."""
        return {
            start: self._fewest_matches(min(start + self.batch_slots, self.slots))
            for start in range(0, self.slots, self.batch_slots)
        }

    def _fewest_matches(self, n_slots: int) -> int:
        """Return the minimum number of matches in `n_slots` slots needed to avoid pruning.

        Under a uniform prior, m matches out of n give P(s >= t) = P(Binomial(n + 1, t) <= m).
        """
        trials = n_slots + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        posteriors = accumulate(
            math.exp(
                math.log(math.comb(trials, count))
                + count * log_p
                + (trials - count) * log_q
            )
            for count in range(n_slots)
        )
        return sum(posterior < self.miss_probability for posterior in posteriors)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Generate one random multiplier per slot. Each is odd, so it permutes 32-bit values."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.slots, dtype="u4"
            )
            | 1
        )
