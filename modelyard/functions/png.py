"""Decoder for the only image format in use: non-interlaced 8-bit greyscale or RGB PNG.

Spark's image data source only decodes files, not the binary columns in tables and requests.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3}
# Each scanline uses one of five filter types: 0 None, 1 Sub, 2 Up, 3 Average, 4 Paeth.
_SUB, _UP, _PAETH = 1, 2, 4


def decode(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to a (height, width, 1 or 3) uint8 array. Return None if it is incomplete, corrupt or unsupported."""
    chunks = _parse_chunks(content or b"")
    if not chunks or chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13:
        return None
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[0][1]
    )
    channels = _CHANNELS_BY_COLOUR_TYPE.get(colour_type)
    if not (width and height and channels) or bit_depth != 8 or any(methods):
        return None
    expected_size = height * (width * channels + 1)
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(
            b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT"),
            expected_size + 1,
        )
    except (zlib.error, OverflowError):
        return None
    if len(raw) != expected_size or not inflater.eof:
        return None
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    filters = scanlines[:, 0]
    residuals = scanlines[:, 1:].reshape(height, width, channels)
    max_filter = filters.max()
    if max_filter > _PAETH:
        return None
    return (
        _unfilter_by_rows(filters, residuals)
        if max_filter <= _UP
        else _unfilter_by_diagonals(filters, residuals)
    )


def decode_rgb(content: bytes | None) -> np.ndarray | None:
    """Like ``decode``, but expand greyscale images to three channels."""
    pixels = decode(content)
    return (
        pixels if pixels is None or pixels.shape[2] == 3 else pixels.repeat(3, axis=2)
    )


def _parse_chunks(content: bytes) -> list[tuple[bytes, bytes]]:
    """Return the (type, data) chunks before IEND, or an empty list if the file is truncated or corrupt."""
    chunks, start = [], len(_SIGNATURE)
    while content.startswith(_SIGNATURE) and start + 12 <= len(content):
        end = start + 8 + int.from_bytes(content[start : start + 4])
        body = content[start + 4 : end]
        if content[end : end + 4] != zlib.crc32(body).to_bytes(4):
            break
        if body[:4] == b"IEND":
            return chunks
        chunks.append((body[:4], body[4:]))
        start = end + 4
    return []


def _unfilter_by_rows(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    pixels = residuals.copy()
    pixels[filters == _SUB] = residuals[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(filters[1:] == _UP) + 1:
        pixels[row] += pixels[row - 1]
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Unfilter a whole anti-diagonal at a time, since each pixel depends only on its left and upper neighbours."""
    height, width, channels = residuals.shape
    padded = np.zeros((height + 1, width + 1, channels), np.int16)
    padded[1:, 1:] = residuals
    flat = padded.reshape(-1, channels)
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        up_left, up, left, current = (
            flat[top * width + diagonal + offset :: width][: bottom - top]
            for offset in (0, 1, width + 1, width + 2)
        )
        d_left = abs(up - up_left)
        d_up = abs(left - up_left)
        d_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            (d_left <= d_up) & (d_left <= d_up_left),
            left,
            np.where(d_up <= d_up_left, up, up_left),
        )
        current += np.choose(
            filters[top:bottom, None], (0, left, up, (left + up) >> 1, paeth)
        )
        current &= 0xFF
    return padded[1:, 1:].astype(np.uint8)
