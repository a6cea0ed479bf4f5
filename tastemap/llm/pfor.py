"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers (Zukowski et al., ICDE 2006).

A block stores 128 integers as offsets from its minimum:

    header      minimum (4 bytes), bit width, number of exceptions, bytes per exception (1 byte each)
    low bits    one 16-byte bit plane per bit of the width, least significant bit first
    exceptions  the positions (1 byte each) of offsets that exceed the bit width, followed by their high bits

All integers are little-endian.
"""

import math

import numpy as np

BLOCK_SIZE = 128

_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack_blocks(blocks: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more blocks, one per row, and return the packed bytes and each block's size in bytes.

    Each block uses the smallest bit width that fits ``percentile`` percent of its offsets.
    """
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = base = sorted_blocks[:, 0]
    headers["width"] = width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - base
    )
    headers["high_bytes"] = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8

    offsets = blocks - base[:, None]
    high_bits = offsets >> width[:, None].astype(np.uint32)
    exception_indices = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )

    masks = _used_byte_masks(headers)
    positions = np.zeros(masks[2].shape, np.uint8)
    patches = np.zeros(masks[2].shape, "<u4")
    positions[masks[2]], patches[masks[2]] = (
        exception_indices % BLOCK_SIZE,
        high_bits.ravel()[exception_indices],
    )
    planes = [
        np.packbits(offsets & np.uint32(1 << bit) != 0).reshape(-1, _BIT_PLANE_BYTES)
        for bit in range(width.max())
    ]
    padded = np.hstack(
        [
            headers.view(np.uint8).reshape(len(blocks), -1),
            *planes,
            positions,
            patches.view(np.uint8),
        ]
    )
    byte_mask = np.hstack(masks)
    return padded[byte_mask], np.count_nonzero(byte_mask, axis=1)


def unpack(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode one or more blocks into one row each. The blocks begin at ``block_starts`` and must fill ``data``."""
    headers = (
        data[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    masks = _used_byte_masks(headers)
    byte_mask = np.hstack(masks)
    padded = np.zeros(byte_mask.shape, np.uint8)
    padded[byte_mask] = data
    _, planes, positions, patches = np.hsplit(
        padded, np.cumsum([mask.shape[1] for mask in masks[:-1]])
    )

    offsets = np.zeros((len(block_starts), BLOCK_SIZE), np.uint32)
    for start in reversed(range(0, planes.shape[1], _BIT_PLANE_BYTES)):
        offsets <<= 1
        offsets |= np.unpackbits(
            planes[:, start : start + _BIT_PLANE_BYTES].ravel()
        ).reshape(-1, BLOCK_SIZE)
    block_ids = np.nonzero(masks[2])[0]
    offsets[block_ids, positions[masks[2]]] |= (
        patches.copy().view("<u4")[masks[2]] << headers["width"][block_ids]
    )
    return offsets + headers["base"][:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _used_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return masks of the bytes each block uses for its header, bit planes, exception positions and high bits.

    Each section is padded to fit the longest across all blocks.
    """
    width, exceptions, high_bytes = (
        headers[name].astype(np.int16)[:, None] for name in _HEADER_DTYPE.names[1:]
    )
    high_byte_indices = np.arange(4 * exceptions.max(), dtype=np.int16)
    return [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), dtype=bool),
        np.arange(_BIT_PLANE_BYTES * width.max(), dtype=np.int16)
        < _BIT_PLANE_BYTES * width,
        np.arange(exceptions.max(), dtype=np.int16) < exceptions,
        (high_byte_indices // 4 < exceptions) & (high_byte_indices % 4 < high_bytes),
    ]
