"""Region proposals for object detection, generated by hierarchically merging similar adjacent regions.

Two regions merge if that loses only a small fraction of the image's colour variance (Ward's criterion). Noise and
texture therefore collapse into a few regions at any resolution, while even small high-contrast regions are preserved.

Small images have so few regions that numpy call overhead dominates, so images are processed in batches with region
IDs that are unique across the batch. No edge connects two images, so each image's result is independent of the others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from modelyard.functions.graphs import label_components

COLOUR_LEVELS = 16
# Maximum fraction of the image's variance that a single merge may lose, for each level of the hierarchy.
MERGE_COST_THRESHOLDS = (1 / 4096, 1 / 512, 1 / 64)
PIXELS_PER_PASS = 1 << 18

_ANCHOR_COLOURS = np.array(list(itertools.product((0.1, 0.5, 0.9), repeat=3)))
NUM_FEATURES = len(_ANCHOR_COLOURS) + 6


@dataclass(frozen=True)
class _Regions:
    """Parallel arrays holding each region's image index, pixel count, mean colour and bounding box."""

    pictures: np.ndarray
    sizes: np.ndarray
    colours: np.ndarray
    boxes: np.ndarray

    def take(self, indices: np.ndarray) -> _Regions:
        return _Regions(
            self.pictures[indices],
            self.sizes[indices],
            self.colours[indices],
            self.boxes[indices],
        )

    def united(
        self, labels: np.ndarray, colour_sums: np.ndarray | None = None
    ) -> _Regions:
        """Merge regions by label (consecutive from 0). Pass ``colour_sums`` to avoid rounding error from the means."""
        order = labels.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
        sizes = np.add.reduceat(self.sizes[order], starts)
        boxes = self.boxes.take(order, axis=0)
        colour_sums = (
            self.colours * self.sizes[:, None] if colour_sums is None else colour_sums
        )
        sums = np.add.reduceat(colour_sums.take(order, axis=0), starts)
        corners = np.minimum.reduceat(boxes[:, :2], starts), np.maximum.reduceat(
            boxes[:, 2:], starts
        )
        return _Regions(
            self.pictures[order[starts]],
            sizes,
            sums / sizes[:, None],
            np.hstack(corners),
        )


def propose_regions(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounding boxes of an image's regions at all levels and their features (colour, then shape).

    Finest-level regions with the same quantised colour are also proposed as one region, since they may belong to
    a partly occluded object. Proposals are deduplicated by box, keeping the finest.
    """
    return propose_regions_batch([pixels])[0]


def propose_regions_batch(
    pictures: Sequence[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run ``propose_regions`` on each image, in batches of about ``PIXELS_PER_PASS`` pixels or one large image."""
    batch_ids = np.cumsum([pixels.size // 3 for pixels in pictures]) // PIXELS_PER_PASS
    batch_ranges = itertools.pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(pictures)]
    )
    return [
        proposal
        for start, stop in batch_ranges
        for proposal in _generate_proposals(pictures[start:stop])
    ]


def _generate_proposals(
    pictures: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    image_bounds = np.array(
        [(0, 0, pixels.shape[1], pixels.shape[0]) for pixels in pictures]
    )
    finest, *coarser = _build_region_hierarchy(pictures, image_bounds)
    colour_labels = np.unique(
        finest.pictures << 32 | _quantise_colours(finest.colours), return_inverse=True
    )[1]
    colour_groups = finest.united(colour_labels)
    levels = [
        (level.pictures, level.sizes, level.colours, level.boxes)
        for level in (finest, colour_groups, *coarser)
    ]
    candidates = _Regions(*map(np.concatenate, zip(*levels)))
    colour_fractions = np.ones(len(candidates.sizes))
    colour_fractions[: len(colour_labels)] = (
        finest.sizes / colour_groups.sizes[colour_labels]
    )

    unique_indices = _unique_box_indices(candidates)
    proposals = candidates.take(unique_indices)
    is_mixed = unique_indices >= len(finest.sizes) + len(colour_groups.sizes)
    features = _compute_region_features(
        proposals, image_bounds, colour_fractions[unique_indices], is_mixed
    ).astype(np.float32)
    spans = itertools.pairwise(
        proposals.pictures.searchsorted(np.arange(len(pictures) + 1)).tolist()
    )
    return (
        (proposals.boxes[start:stop], features[start:stop]) for start, stop in spans
    )


def _unique_box_indices(regions: _Regions) -> np.ndarray:
    """Return the index of the first region with each distinct box in each image, ordered by image."""
    sort_keys = np.vstack([regions.boxes.T, regions.pictures])
    order = np.lexsort(sort_keys)
    first_indices = order[
        np.diff(sort_keys.take(order, axis=1), prepend=-1).any(axis=0)
    ]
    return first_indices[np.lexsort((first_indices, regions.pictures[first_indices]))]


def _build_region_hierarchy(
    pictures: Sequence[np.ndarray], image_bounds: np.ndarray
) -> list[_Regions]:
    """Return the regions at each level, merging upwards from connected components of the same quantised colour."""
    channels = np.ascontiguousarray(
        np.concatenate([pixels.reshape(-1, 3) for pixels in pictures]).T
    )
    regions, edges = _find_connected_components(channels, image_bounds)

    variances = _sum_squared_deviations(pictures, regions)
    levels = []
    for threshold in MERGE_COST_THRESHOLDS:
        while (merges := _cheap_merges(regions, edges, threshold * variances)).size:
            labels = _relabel_consecutively(
                label_components(len(regions.sizes), *merges)
            )
            regions = regions.united(labels)
            edges = _distinct_pairs(labels[edges])
        if not levels or regions is not levels[-1]:
            levels.append(regions)
    return levels


def _sum_squared_deviations(
    pictures: Sequence[np.ndarray], components: _Regions
) -> np.ndarray:
    """Return each image's sum of squared deviations from its mean colour. Integers keep the subtraction exact."""
    per_image = components.united(components.pictures)
    sums = (
        np.rint(per_image.colours * per_image.sizes[:, None])
        .astype(np.int64)
        .astype(object)
    )
    sums_of_squares = np.array(
        [int(np.square(pixels, dtype=np.uint16).sum()) for pixels in pictures], object
    )
    sizes = per_image.sizes.astype(object)
    return ((sizes * sums_of_squares - (sums * sums).sum(axis=1)) / sizes).astype(float)


def _find_connected_components(
    channels: np.ndarray, image_bounds: np.ndarray
) -> tuple[_Regions, np.ndarray]:
    """Return the connected components of each quantised colour and their adjacency edges, built from horizontal runs.

    ``channels`` holds the red, green and blue values of all pixels in row-major order, with the images concatenated.
    """
    widths = image_bounds[:, 2]
    heights = image_bounds[:, 3]
    colour_codes = _quantise_colours(channels.T)
    is_run_start = np.r_[True, colour_codes[1:] != colour_codes[:-1]]
    is_run_start[np.cumsum(widths.repeat(heights))[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    image_offsets = np.r_[0, np.cumsum(widths * heights)]
    lengths = np.diff(starts, append=len(colour_codes))
    image_ids = image_offsets.searchsorted(starts, side="right") - 1
    rows, columns = divmod(starts - image_offsets[image_ids], widths[image_ids])
    sums = np.add.reduceat(channels, starts, axis=1, dtype=np.int64).T
    boxes = np.column_stack([columns, rows, columns + lengths, rows + 1])
    runs = _Regions(image_ids, lengths, sums / lengths[:, None], boxes)
    pixel_to_run = np.arange(len(starts), dtype=np.min_scalar_type(len(starts))).repeat(
        lengths
    )

    # Adjacent runs first touch at the start of one of them, so only check left of, above and below each run's start.
    row_strides = widths[image_ids]
    right, lower, upper = map(
        np.flatnonzero, (columns > 0, rows > 0, rows + 1 < heights[image_ids])
    )
    above = pixel_to_run[(starts - row_strides)[lower]]
    below = pixel_to_run[(starts + row_strides)[upper]]
    starts_earlier = columns[below] < columns[upper]
    edges = np.hstack(
        [
            (right, right - 1),
            (lower, above),
            (upper[starts_earlier], below[starts_earlier]),
        ]
    )
    same_colour = np.equal(*colour_codes[starts][edges])
    labels = _relabel_consecutively(
        label_components(len(starts), *edges.compress(same_colour, axis=1))
    )
    return runs.united(labels, sums), _distinct_pairs(
        labels[edges.compress(~same_colour, axis=1)]
    )


def _cheap_merges(
    regions: _Regions, edges: np.ndarray, max_costs: np.ndarray
) -> np.ndarray:
    """Return each region's lowest-cost merge below its image's ``max_costs``, if the neighbour is at least as large.

    The size condition prevents a tiny region from bridging two large ones.
    """
    sizes, (colours_a, colours_b) = regions.sizes[edges], regions.colours[edges]
    costs = (
        sizes.prod(axis=0)
        / sizes.sum(axis=0)
        * np.square(colours_a - colours_b).sum(axis=1)
    )
    eligible = np.flatnonzero(costs < max_costs[regions.pictures[edges[0]]])
    endpoints = edges[:, eligible[costs[eligible].argsort(kind="stable")]].T.ravel()
    src, first_indices = np.unique(endpoints, return_index=True)
    dst = endpoints[first_indices ^ 1]
    return np.stack([src, dst])[:, regions.sizes[src] <= regions.sizes[dst]]


def _compute_region_features(
    regions: _Regions,
    image_bounds: np.ndarray,
    colour_fractions: np.ndarray,
    is_mixed: np.ndarray,
) -> np.ndarray:
    image_bounds = image_bounds[regions.pictures]
    box_dims = regions.boxes[:, 2:] - regions.boxes[:, :2]
    anchor_similarity = 3 * np.exp(
        -12 * np.square(regions.colours[:, None] / 255 - _ANCHOR_COLOURS).sum(axis=2)
    )
    border_contact = (regions.boxes == image_bounds).mean(axis=1)
    context = border_contact, colour_fractions, is_mixed
    return np.column_stack(
        [
            anchor_similarity,
            regions.sizes / box_dims.prod(axis=1),
            box_dims / image_bounds[:, 2:],
            *context,
        ]
    )


def _quantise_colours(colours: np.ndarray) -> np.ndarray:
    red, green, blue = np.moveaxis(colours // (256 // COLOUR_LEVELS), -1, 0).astype(
        np.uint16
    )
    return (red * COLOUR_LEVELS + green) * COLOUR_LEVELS + blue


def _relabel_consecutively(labels: np.ndarray) -> np.ndarray:
    """Map labels to consecutive integers starting at 0, preserving the grouping."""
    return (np.cumsum(np.bincount(labels.ravel()) > 0) - 1)[labels]


def _distinct_pairs(pairs: np.ndarray) -> np.ndarray:
    low, high = np.minimum(*pairs), np.maximum(*pairs)
    packed = np.sort((low << 32 | high)[low != high])
    return np.stack(np.divmod(packed[np.diff(packed, prepend=-1) != 0], 1 << 32))
