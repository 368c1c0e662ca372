"""Unoptimized reference implementations of PNG encoding, decoding and image preprocessing for tests."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from functools import cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def make_noise_image(seed: int, height: int, width: int, channels: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _filter_predictor(
    filter_type: int, row: Sequence[int], prev_row: Sequence[int], i: int, channels: int
) -> int:
    a, b, c = (
        (row[i - channels], prev_row[i], prev_row[i - channels])
        if i >= channels
        else (0, prev_row[i], 0)
    )
    return (
        min((a, b, c), key=lambda value: abs(a + b - c - value))
        if filter_type == 4
        else (0, a, b, (a + b) // 2)[filter_type]
    )


def encode_png(pixels: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    height, width, channels = pixels.shape
    scanlines, prev_row = bytearray(), [0] * (width * channels)
    for row_index, row in enumerate(pixels.reshape(height, -1).tolist()):
        filter_type = filters[row_index % len(filters)]
        scanlines += bytes(
            [filter_type]
            + [
                (
                    (value - _filter_predictor(filter_type, row, prev_row, i, channels))
                    % 256
                    if filter_type
                    else value
                )
                for i, value in enumerate(row)
            ]
        )
        prev_row = row
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    return (
        PNG_SIGNATURE
        + encode_png_chunk(b"IHDR", header)
        + encode_png_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_png_chunk(b"IEND", b"")
    )


@cache
def decode_png(content: bytes | None) -> np.ndarray | None:
    if (
        not content
        or not content.startswith(PNG_SIGNATURE)
        or not content.endswith(encode_png_chunk(b"IEND", b""))
    ):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", content[16:26])
    channels = 3 if colour_type else 1
    data = b""
    offset = 8
    while offset < len(content):
        length, type_code = struct.unpack(">I4s", content[offset : offset + 8])
        data += (
            content[offset + 8 : offset + 8 + length] if type_code == b"IDAT" else b""
        )
        offset += length + 12
    rows = [[0] * (width * channels)]
    for type_code, *row in (
        np.frombuffer(zlib.decompress(data), np.uint8).reshape(height, -1).tolist()
    ):
        for i in range(len(row) if type_code else 0):
            row[i] = (
                row[i] + _filter_predictor(type_code, row, rows[-1], i, channels)
            ) % 256
        rows.append(row)
    return np.array(rows[1:]).reshape(height, width, channels)


def resize_image(pixels: np.ndarray) -> np.ndarray:
    """Convert the image to RGB and resize it with bilinear interpolation so its shorter side is 240 pixels."""
    image = np.broadcast_to(pixels, (*pixels.shape[:2], 3)).astype(float)
    for axis, old_size in enumerate(pixels.shape[:2]):
        new_size = 240 * old_size // min(pixels.shape[:2])
        src_coords = np.clip(
            (np.arange(new_size) + 0.5) * old_size / new_size - 0.5, 0, old_size - 1
        )
        weight = (src_coords % 1).reshape([-1] + [1] * (2 - axis))
        image = (
            image.take(np.floor(src_coords).astype(int), axis) * (1 - weight)
            + image.take(np.ceil(src_coords).astype(int), axis) * weight
        )
    return image


def crop_and_normalize(
    pixels: np.ndarray,
    left: int | None = None,
    top: int | None = None,
    flipped: bool = False,
) -> np.ndarray:
    image = resize_image(pixels)
    if left is None:
        top, left = (round((side - 224) / 2) for side in image.shape[:2])
    crop = image[top : top + 224, left : left + 224]
    return (((crop[:, ::-1] if flipped else crop) / 255 - 0.5) / 0.5).transpose(2, 0, 1)


def block_features(crop: np.ndarray) -> np.ndarray:
    return crop.reshape(3, 4, 56, 4, 56).mean(axis=(2, 4)).ravel()


@cache
def center_crop_features(content: bytes | None) -> np.ndarray | None:
    pixels = decode_png(content)
    return None if pixels is None else block_features(crop_and_normalize(pixels))
