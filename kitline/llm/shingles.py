"""Executor-side helpers for the Jaccard join: build shingle sets, derive join keys, and compare sets in a tile."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kitline.llm.words import WHITESPACE_TRANSLATION, iter_chunks, mix64, word_hashes

# Number of hash buckets used to count shingle frequencies, independent of corpus size.
NUM_COUNTERS = 1 << 20
# The low bits of a join key hold its size band: the bit length of the set sizes it covers.
BAND_MASK = 63
# With fewer hash partitions, small sets would too often be keyed on an empty one, which unrelated sets share.
_MIN_PARTS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity lies between 1 and 100 percent."
            )

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a match at least as large."""
        return size * (100 - self.percent) // self.percent

    def is_reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    for chunk in iter_chunks(texts):
        hashes, word_counts = word_hashes(chunk, WHITESPACE_TRANSLATION)
        windows = _window_hashes(hashes, shingle_size)
        for end, n_words in zip(np.cumsum(word_counts).tolist(), word_counts.tolist()):
            if n_words < shingle_size:
                yield _window_hashes(hashes[end - n_words : end], max(n_words, 1))
            else:
                shingles = np.sort(windows[end - n_words : end - shingle_size + 1])
                yield shingles[_run_starts(shingles)]


def counter_index(shingles: np.ndarray) -> np.ndarray:
    """Return the index of each shingle's frequency counter."""
    return (shingles & (NUM_COUNTERS - 1)).view(np.int64)


def frequency_grades(counters: np.ndarray) -> np.ndarray:
    """Grade each counter's excess over the median on a log2 scale, where 0 is within hash collision noise."""
    excess = counters - np.median(counters)
    noise = 8 * np.median(np.abs(excess)) + 8
    return np.log2(np.maximum(excess / noise, 0) + 1).astype(np.uint8)


def band_keys(
    shingles: np.ndarray, grades: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return join keys such that any two matching sets share at least one, in the smaller set's size band.

    Each band splits the hash range into more partitions than its matching sets have differing shingles. If two
    sets differ in h shingles, at most h partitions differ, so their first h + 1 partitions overlap under any
    ordering that depends only on the partition itself (Deng et al., 2015). Partitions with rare shingles sort
    first, so boilerplate shared by many documents does not generate candidate pairs.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64)
    shingle_grades = grades[counter_index(shingles)]
    min_match_size = -(-size * similarity.percent // 100)
    keys = []
    for band in range(min_match_size.bit_length(), size.bit_length() + 1):
        max_size = (1 << band) - 1
        n_parts = max(3 * (similarity.slack(max_size) + 1) // 2, _MIN_PARTS)
        part_ids = (((shingles >> 32) * n_parts) >> 32).view(np.int64)
        starts = _run_starts(part_ids)
        nonempty_parts = part_ids[starts]

        part_hashes = np.arange(n_parts, dtype=np.uint64)
        part_hashes[nonempty_parts] += np.add.reduceat(shingles, starts)
        min_grades = np.full(n_parts, 255, np.uint8)
        min_grades[nonempty_parts] = np.minimum.reduceat(shingle_grades, starts)
        min_grade_counts = np.bincount(
            part_ids[shingle_grades == min_grades[part_ids]], minlength=n_parts
        )
        prefix_parts = np.lexsort((-min_grade_counts, min_grades))[
            : similarity.slack(min(size, max_size)) + 1
        ]
        keys.append(mix64(part_hashes[prefix_parts]).view(np.int64) & ~BAND_MASK | band)
    return np.concatenate(keys)


def bitmap_signature(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Return an XOR bitmap signature in which each shingle toggles one bit (Sandes et al., 2017)."""
    flip_counts = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def find_tile_pairs(
    sets: Sequence[np.ndarray],
    band: int,
    sides: np.ndarray,
    components: np.ndarray | None,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each matching pair of sets on different ``sides`` of a tile.

    A length filter prunes most pairs. A bitmap filter prunes nearly all others: each differing bit implies a
    differing shingle, which gives an upper bound on the overlap. Only the remaining candidates are intersected.

    ``components`` holds each set's known connected component. If given, only pairs that merge two components are
    considered, so a tile of near-duplicates costs one intersection per set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    order = np.argsort(sizes, kind="stable")
    candidate_ends = np.searchsorted(
        sizes[order], 100 * sizes[order] // similarity.percent, side="right"
    )
    bitmaps = np.stack(
        [bitmap_signature(shingles, max(64, 2 << band)) for shingles in sets]
    )

    for rank, probe in enumerate(order[:-1]):
        candidates = order[rank + 1 : candidate_ends[rank]]
        candidates = candidates[sides[candidates] != sides[probe]]
        if components is not None:
            candidates = candidates[components[candidates] != components[probe]]
        if not (sizes[probe] and len(candidates)):
            continue
        total_sizes = sizes[candidates] + sizes[probe]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[
            similarity.is_reached((total_sizes - hamming_distances) // 2, total_sizes)
        ]:
            if components is not None and components[candidate] == components[probe]:
                continue
            overlap = _intersection_size(sets[probe], sets[candidate])
            total_size = sizes[probe] + sizes[candidate]
            if similarity.is_reached(overlap, total_size):
                yield probe, candidate, overlap / (total_size - overlap)
                if components is not None:
                    components = np.where(
                        components == components[candidate],
                        components[probe],
                        components,
                    )


def _intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    return np.count_nonzero(
        larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, window_size):
        combined = (
            combined * np.uint64(0xD1342543DE82EF95)
            + hashes[offset : offset + n_windows]
        )
    return mix64(combined)
