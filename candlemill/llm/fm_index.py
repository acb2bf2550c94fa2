"""A compressed per-shard FM-index (Ferragina and Manzini, 2000) with batched pattern search."""

import numpy as np

from candlemill.llm.words import RaggedArray, sizes_to_offsets


class BitVector:
    """A packed bit vector that supports rank queries.

    Each block stores 32 bits in its lower half and the count of preceding ones in its upper half.
    """

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little").tobytes()
        words = np.frombuffer(packed.ljust(4 * (len(bits) // 32 + 1), b"\0"), "<u4")
        self._blocks = sizes_to_offsets(np.bitwise_count(words))[:-1] << 32 | words
        self.nbytes = self._blocks.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position. This is the hot path, so operations are in place."""
        blocks = self._blocks.take(positions >> 5, mode="clip")
        low_bits = blocks.astype(np.uint32)
        low_bits <<= 32 - (positions & 31)
        blocks >>= 32
        ranks = blocks.astype(np.uint32)
        ranks += np.bitwise_count(low_bits)
        return ranks


class WaveletTree:
    """A sequence that supports rank queries, compressed to within a bit per symbol of its entropy.

    Each symbol's path is its Shannon code, so frequent symbols have shallow leaves. Each level is
    stably partitioned with zeros before ones, so no pointers between nodes are needed. Symbols and
    positions are unsigned 32-bit integers.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._codes, self._depths = _build_shannon_codes(
            np.bincount(symbols, minlength=2).clip(1)
        )
        self._levels, codes = [], self._codes[symbols]
        for level, size in enumerate(_level_sizes(self._depths[symbols])):
            codes = codes[:size]
            bits = (codes >> level & 1).astype(bool)
            self._levels.append((BitVector(bits), size - int(bits.sum())))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        alphabet = np.arange(len(self._codes), dtype=np.uint32)
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    @property
    def nbytes(self) -> int:
        """The size of all levels in bytes, including their precomputed rank counts."""
        return sum(bits.nbytes for bits, _ in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, for one or more rows of positions."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to leaves. Sorting deepest first makes each level's active symbols a prefix."""
        depths = self._depths.take(symbols)
        order = np.argsort(~depths, kind="stable")
        codes = self._codes.take(symbols.take(order))
        positions = positions.take(order, axis=-1)
        for level, ((bits, n_zeros), size) in enumerate(
            zip(self._levels, _level_sizes(depths))
        ):
            active_positions = positions[..., :size]
            ranks = bits.rank(active_positions)
            is_one = codes[:size] >> level & 1
            active_positions -= ranks
            active_positions += is_one * (ranks + n_zeros - active_positions)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=-1)


class FMIndex:
    """Counts the occurrences of patterns in texts, without storing the texts or a suffix array.

    Symbols are numbered from 1. Texts flagged in `count_twice` count as if they were indexed twice.
    """

    def __init__(self, texts: RaggedArray, count_twice: np.ndarray) -> None:
        symbols = np.insert(texts.values, texts.bounds[1:], 0).astype(np.uint32)
        order = _sort_rotations(symbols, int(texts.sizes.max()) + 1)
        self._size = len(symbols)
        self._smaller = sizes_to_offsets(np.bincount(symbols)).astype(np.uint32)
        self._preceding = WaveletTree(symbols[order - 1])
        self._doubled = BitVector(np.repeat(count_twice, texts.sizes + 1)[order])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        min_count: int = 1,
    ) -> np.ndarray:
        """Return the longest match length before each end with at least `min_count` occurrences.

        Backward search extends all matches one symbol at a time, up to their `max_lengths`, which
        must be positive.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.array([[0], [self._size]], np.uint32).repeat(len(ends), axis=1)
        symbols = np.where(symbols < len(self._smaller) - 1, symbols, 0).astype(
            np.uint32
        )
        length = 0
        while len(active):
            length += 1
            symbol = symbols[ends[active] - length]
            intervals = self._smaller[symbol] + self._preceding.rank(symbol, intervals)
            start, end = intervals + self._doubled.rank(intervals)
            is_match = (end - start >= min_count) & (symbol > 0)
            lengths[active[is_match]] = length
            can_extend = is_match & (max_lengths[active] > length)
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return lengths


def _build_shannon_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's prefix code (least significant bit first) and code length.

    Codes that terminate at a level take its largest values, so their symbols can be truncated from
    the end of the level without shifting the other positions.
    """
    depths = np.ceil(np.log2(counts.sum() / counts)).astype(np.uint8)
    codes = np.zeros(len(counts), np.uint32)
    nodes = np.zeros(1, np.uint32)
    for level in range(depths.max()):
        nodes = np.concatenate([nodes, nodes | 1 << level])
        leaf_symbols = np.flatnonzero(depths == level + 1)
        nodes, codes[leaf_symbols] = np.split(nodes, [len(nodes) - len(leaf_symbols)])
    return codes, depths


def _level_sizes(depths: np.ndarray) -> list[int]:
    """Return the number of codes at each level, given the code lengths."""
    return (len(depths) - np.bincount(depths).cumsum()[:-1]).tolist()


def _sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation offsets sorted by their first `depth` symbols, using prefix doubling."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        order, keys = _sort_with_indices(
            ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        )
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks[order] = sizes_to_offsets(keys[1:] != keys[:-1])


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices and sorted keys. Packing indices into keys is faster than `argsort`."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys), np.sort(keys)
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, packed >> index_bits
