"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level ``k`` stores the ``k``-th chunk of every value
that has one. A continuation bitmap flags values with more chunks. The rank of a set bit, computed with a rank
directory, is the index of the next chunk. Random access therefore takes a few small reads and no decompression.

Binary layout (little-endian): the number of levels (8 bytes), each level's bit width and chunk count
(8 bytes each), then the levels. Each level stores its packed chunks. All but the last also store a bitmap and a rank
directory, with one 8-byte count of preceding set bits per ``RANK_BLOCK_BITS`` bits of the bitmap.
"""

import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gaugeworks.llm.words import boundaries

RANK_BLOCK_BITS = 1024

# Reads a byte range from a file, given an offset and a size.
RangeReader = Callable[[int, int], bytes]

_BITS_PER_FLAG = 1 + 64 / RANK_BLOCK_BITS


def optimal_bit_widths(values: np.ndarray) -> list[int]:
    """Return the per-level bit widths that minimise the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_start_bit: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best_by_start_bit[low] = min(
            (
                n_chunks * (high - low + _BITS_PER_FLAG * (high < max_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_start_bit.items()
        )
    return best_by_start_bit[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the chunks so that each group of eight occupies ``width`` bytes."""
    lanes = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        bits = lanes[:, lane].astype(np.uint64) << shift
        for byte_index in range((shift + width + 7) // 8):
            packed[:, first_byte + byte_index] |= (bits >> 8 * byte_index).astype(
                np.uint8
            )
    return packed


def encode(values: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit integers as directly addressable codes."""
    widths = optimal_bit_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values & (1 << width) - 1, width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, -len(values) % RANK_BLOCK_BITS)),
                bitorder="little",
            )
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, RANK_BLOCK_BITS // 8).sum(axis=1)
            )
            sections += [bitmap, boundaries(block_popcounts)[:-1].astype("<i8")]
            values = values.compress(has_next_chunk) >> width
    return b"".join(
        section.tobytes() for section in (np.array(header, "<i8"), *sections)
    )


def read_longs(read_range: RangeReader, offset: int, count: int) -> np.ndarray:
    """Read ``count`` little-endian 64-bit integers starting at ``offset``."""
    return np.frombuffer(read_range(offset, 8 * count), "<i8")


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int
    end: int


class DirectlyAddressableCodes:
    """Random-access reader for values encoded at ``offset`` in a file. Reads only the bytes each lookup needs."""

    def __init__(self, read_range: RangeReader, offset: int = 0):
        [n_levels] = read_longs(read_range, offset, 1).tolist()
        level_headers = (
            read_longs(read_range, offset + 8, 2 * n_levels).reshape(-1, 2).tolist()
        )
        self._read, self._levels = read_range, []
        offset += 8 + 16 * n_levels
        for width, count in level_headers:
            n_rank_blocks = -(-count // RANK_BLOCK_BITS)
            section_sizes = (
                -(-count // 8) * width,
                n_rank_blocks * RANK_BLOCK_BITS // 8,
                n_rank_blocks * 8,
            )
            self._levels.append(
                _Level(
                    width, count, *itertools.accumulate(section_sizes, initial=offset)
                )
            )
            offset = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        return int(self.between(place, place + 1)[0])

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the values at indices ``[start, end)``, using one rank query per level regardless of range size."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"There are {len(self)} numbers, so none from {start} up to {end}"
            )
        return self._from_level(0, int(start), int(end))

    def _from_level(self, depth: int, start: int, end: int) -> np.ndarray:
        if start == end:
            return np.zeros(0, "<u4")
        level = self._levels[depth]
        values = self._chunks(level, start, end)
        if depth + 1 < len(self._levels):
            rank, continued_indices = self._marks(level, start, end)
            values[continued_indices] |= (
                self._from_level(depth + 1, rank, rank + len(continued_indices))
                << level.width
            )
        return values

    def _chunks(self, level: _Level, start: int, end: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * level.width, 8)
        data = self._read(
            level.chunks_at + first_byte, -(-end * level.width // 8) - first_byte
        )
        int64_view = np.ndarray(len(data), "<i8", data + bytes(8), strides=(1,))
        bit_offsets = np.arange(
            first_bit, first_bit + (end - start) * level.width, level.width
        )
        return (int64_view[bit_offsets >> 3] >> (bit_offsets & 7)).astype("<u4") & (
            1 << level.width
        ) - 1

    def _marks(self, level: _Level, start: int, end: int) -> tuple[int, np.ndarray]:
        """Return the rank at ``start`` and the relative indices of the continuation bits set in ``[start, end)``."""
        rank_block, bit_offset = divmod(start, RANK_BLOCK_BITS)
        data = self._read(
            level.bitmap_at + rank_block * RANK_BLOCK_BITS // 8,
            -(-(bit_offset + end - start) // 8),
        )
        flags = np.unpackbits(
            np.frombuffer(data, np.uint8),
            count=bit_offset + end - start,
            bitorder="little",
        ).view(bool)
        [base_rank] = read_longs(
            self._read, level.ranks_at + 8 * rank_block, 1
        ).tolist()
        return base_rank + int(np.count_nonzero(flags[:bit_offset])), np.flatnonzero(
            flags[bit_offset:]
        )
