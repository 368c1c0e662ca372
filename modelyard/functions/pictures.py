"""Image preprocessing for classifiers: resize, crop, flip and normalise.

Bilinear resizing and average pooling are both linear along each axis. A crop therefore reduces to one small weight
matrix per axis, and block means are computed directly from the source pixels without materialising the resized image.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHORTER_SIDE = 240
CROP_SIDE = 224
BLOCKS = 4


@dataclass(frozen=True)
class Crop:
    """A square crop of the resized image, ``CROP_SIDE`` pixels per side and optionally flipped horizontally."""

    left: int
    top: int
    flipped: bool = False


def resized_size(pixels: np.ndarray) -> tuple[int, int]:
    """Return the (width, height) after scaling the shorter side to ``SHORTER_SIDE``."""
    height, width = pixels.shape[:2]
    shorter = min(width, height)
    return SHORTER_SIDE * width // shorter, SHORTER_SIDE * height // shorter


def centre_crop(pixels: np.ndarray) -> Crop:
    return Crop(*(round((side - CROP_SIDE) / 2) for side in resized_size(pixels)))


def normalised_crop(pixels: np.ndarray, crop: Crop | None = None) -> np.ndarray:
    """Return the crop (centre crop by default) as a (channels, 224, 224) array normalised to [-1, 1]."""
    return _resample(pixels, crop or centre_crop(pixels), CROP_SIDE)


def block_means(pixels: np.ndarray, crop: Crop | None = None) -> np.ndarray:
    """Average-pool ``normalised_crop`` to a 4 x 4 grid, flattened in (channel, row, column) order."""
    return _resample(pixels, crop or centre_crop(pixels), BLOCKS).ravel()


def _resample(pixels: np.ndarray, crop: Crop, output_size: int) -> np.ndarray:
    width, height = resized_size(pixels)
    row_weights = _axis_weights(pixels.shape[0], height, crop.top, output_size)
    column_weights = _axis_weights(pixels.shape[1], width, crop.left, output_size)
    planes = np.ascontiguousarray(pixels.transpose(2, 0, 1), dtype=np.float64)
    values = row_weights @ planes @ column_weights.T
    return np.clip((values[:, :, ::-1] if crop.flipped else values) / 127.5 - 1, -1, 1)


def _axis_weights(
    src_size: int, scaled_size: int, offset: int, num_bins: int
) -> np.ndarray:
    """Return the weight of each of ``src_size`` source pixels in each of ``num_bins`` equal bins of the crop."""
    crop_coords = np.arange(CROP_SIDE)
    src_coords = np.clip(
        (crop_coords + offset + 0.5) * src_size / scaled_size - 0.5, 0, src_size - 1
    )
    lower = src_coords.astype(np.intp)
    bin_start = crop_coords * num_bins // CROP_SIDE * src_size
    weights = np.bincount(
        bin_start + lower, 1 - (src_coords - lower), num_bins * src_size
    )
    weights += np.bincount(
        bin_start + np.minimum(lower + 1, src_size - 1),
        src_coords - lower,
        num_bins * src_size,
    )
    return weights.reshape(num_bins, src_size) * (num_bins / CROP_SIDE)


def compute_value_regions(
    plane: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values of a 2D array in ascending order, with their pixel counts and bounding boxes.

    Each bounding box is the (min column, min row, max column, max row) of the pixels with that value.
    """
    order = np.argsort(plane, axis=None, kind="stable")
    values, starts, counts = np.unique(
        plane.ravel()[order], return_index=True, return_counts=True
    )
    rows, columns = divmod(order, plane.shape[1])
    bounds = [
        ufunc.reduceat(coords, starts)
        for ufunc in (np.minimum, np.maximum)
        for coords in (columns, rows)
    ]
    return values, counts, np.stack(bounds, axis=1)
