"""Weighted MinHash by improved consistent weighted sampling (Ioffe, ICDM 2010), and LSH banding."""

import numpy as np

from freshet.llm.batches import mix64

_TABLE_BITS = 12
_ELEMENTS_PER_CHUNK = 1024


class WeightedMinHashSampler:
    """Draws ``n_samples`` from weighted sets of 64-bit elements.

    An element's random variates come from four precomputed tables, indexed by bits of its hash.
    """

    def __init__(self, n_samples: int):
        shape = 5, 1 << _TABLE_BITS, n_samples
        uniform = ((mix64(np.arange(np.prod(shape))) >> 12) + 0.5).reshape(
            shape
        ) / 2**52
        exponential = -np.log(uniform[1:])
        tables = (
            exponential[0] + exponential[1],
            uniform[0],
            exponential[2],
            exponential[3],
        )
        self._tables = [table.astype(np.float32) for table in tables]
        self._columns = np.arange(n_samples)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the set's MinHash signature.

        Two signatures match at a position with probability equal to the sets' weighted Jaccard
        similarity.
        """
        gamma, uniform, first_exponential, second_exponential = self._tables
        min_a = np.full(len(self._columns), np.inf, np.float32)
        signature = np.zeros(len(self._columns), np.uint64)
        for start in range(0, len(elements), _ELEMENTS_PER_CHUNK):
            chunk = slice(start, start + _ELEMENTS_PER_CHUNK)
            hashes = mix64(elements[chunk])
            rows = [(hashes >> _TABLE_BITS * n) % len(gamma) for n in range(4)]
            # Variable names follow the paper's notation.
            r, beta = gamma[rows[0]], uniform[rows[1]]
            c = first_exponential[rows[2]] + second_exponential[rows[3]]
            t = np.floor(np.log(weights[chunk], dtype=np.float32)[:, None] / r + beta)
            a = c * np.exp(r * (beta - t - 1))
            min_indices = a.argmin(axis=0), self._columns
            chunk_signature = mix64(
                hashes[min_indices[0]] + t[min_indices].astype(np.int64).view(np.uint64)
            )
            signature = np.where(a[min_indices] < min_a, chunk_signature, signature)
            min_a = np.minimum(min_a, a[min_indices])
        return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed hash per LSH band, salted by position so that keys differ across bands."""
    salted_hashes = mix64(signature + np.arange(len(signature), dtype=np.uint64))
    return salted_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
