"""A Bloom filter over 64-bit hashes, built with Spark and queried with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_HASH = 512
_LEAST_BITS, _MOST_BITS = 2**16, 2**28
_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MB. At the cap, additional items only raise the false positive rate."""

    blocks: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that the filter might contain."""
        candidates = np.flatnonzero(self._is_set(hashes))
        for shift in _SHIFTS[1:]:
            candidates = candidates[self._is_set(hashes[candidates] >> shift)]
        return candidates

    def _is_set(self, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self.blocks[(bit_indices >> 6) & (len(self.blocks) - 1)]
            >> (bit_indices & 63)
        ) & 1 == 1


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of hashes. The input is scanned twice."""
    num_bits = min(
        max(1 << (hashes.count() * _BITS_PER_HASH).bit_length(), _LEAST_BITS),
        _MOST_BITS,
    )
    bit_indices = F.array(
        *(F.shiftright(hashes[0], shift).bitwiseAND(num_bits - 1) for shift in _SHIFTS)
    )
    by_block = hashes.select(F.explode(bit_indices).alias("bit")).groupBy(
        F.shiftright("bit", 6)
    )
    block_masks = by_block.agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))")).toArrow()
    blocks = np.zeros(num_bits // 64, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return BloomFilter(blocks)
