"""Binary serialisation of images decoded by Spark's image data source, for use in place of raw file content."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions import png

# Layout: magic bytes, then height, width and channels as 32-bit integers, then row-major greyscale, BGR or BGRA pixels.
_MAGIC_BYTES = b"modelyard bitmap"
_SHAPE_FIELDS = ("height", "width", "nChannels")


def encode_bitmap(image: Column) -> Column:
    """Serialise an image struct to bytes. An image that Spark could not decode yields only the magic bytes."""
    shape = [F.unhex(F.lpad(F.hex(image[name]), 8, "0")) for name in _SHAPE_FIELDS]
    return F.when(image["mode"] < 0, F.lit(_MAGIC_BYTES)).otherwise(
        F.concat(F.lit(_MAGIC_BYTES), *shape, image["data"])
    )


def decode_rgb(content: bytes | None) -> np.ndarray | None:
    """Decode a bitmap or PNG to a (height, width, 3) uint8 array, dropping alpha. Return None if unreadable."""
    if content is None or not content.startswith(_MAGIC_BYTES):
        return png.decode_rgb(content)
    if content == _MAGIC_BYTES:
        return None
    shape = np.frombuffer(content, ">u4", len(_SHAPE_FIELDS), len(_MAGIC_BYTES))
    pixels = np.frombuffer(
        content, np.uint8, offset=len(_MAGIC_BYTES) + shape.nbytes
    ).reshape(shape)
    return pixels[:, :, [0, 0, 0] if shape[2] == 1 else [2, 1, 0]]
