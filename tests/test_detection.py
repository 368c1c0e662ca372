from __future__ import annotations

import math
import random
import re
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.sources.tables import create_literal_df
from modelyard.sources.versioned import VersionedTable
from modelyard.vision import detections, jobs, precision, sql
from modelyard.vision.annotations import CLASS_NAMES
from tests.pictures import decode_png, encode_png, make_noise_image
from tests.support import assert_rows_equal, group_by_key, read_json_lines, to_tuples


def xml_object(name: str, x1=0, y1=0, x2=10, y2=10, extra_xml="") -> str:
    corners = f"<xmin>{x1}</xmin><ymin>{y1}</ymin><xmax>{x2}</xmax><ymax>{y2}</ymax>"
    return f"<object><name>{name}</name><bndbox>{corners}</bndbox>{extra_xml}</object>"


def make_annotation_xml(*objects: str) -> str:
    return f"<annotation>{''.join(objects)}</annotation>"


# Synthetic annotations and masks, many deliberately malformed.
EDGE_CASE_ANNOTATIONS = {
    "twins": make_annotation_xml(
        xml_object("dog"), xml_object("dog"), xml_object("cat", 20, 0, 30, 10)
    ),
    "none": make_annotation_xml(f"<group>{xml_object('dog')}</group>"),
    "repeats": make_annotation_xml(
        xml_object(
            " c<!-- x -->at\n", "-1.5", "+2", ".5", "7.", "<name>dog</name><bndbox/>"
        )
    ),
    "root": "<other/>",
    "trailing": make_annotation_xml() + "<annotation/>",
    "case": make_annotation_xml(xml_object("dog"), xml_object("Dog")),
    "nan": make_annotation_xml(xml_object("dog", "NaN")),
    "suffix": make_annotation_xml(xml_object("dog", "1f")),
    "boxless": make_annotation_xml("<object><name>dog</name></object>"),
    "latin": make_annotation_xml("<note>é</note>").encode("latin-1"),
    "empty": "",
} | {f"tie{n}": make_annotation_xml(xml_object("sofa")) for n in range(60)}
EDGE_CASE_PEDESTRIAN_FILES = {
    "PNGImages/a.png": b"",
    "PNGImages/b.png.png": b"",
    "PNGImages/c": b"",
    "PNGImages/d.png": b"",
    "PedMasks/a_mask.png": encode_png(make_noise_image(1, 9, 7, 1) // 64 + 3, (4, 3)),
    "PedMasks/b.png_mask.png": encode_png(make_noise_image(1, 4, 4, 3)),
    "PedMasks/c": encode_png(np.full((3, 3, 1), 9)),
}


def make_edge_case_detections() -> list[dict]:
    def make_row(name: str, prediction, model="base") -> dict:
        return {
            "image_key": f"photos/odd/v1/JPEGImages/{name}.jpg",
            "model": model,
            "prediction": prediction,
        }

    box, rng = [0, 0, 10, 10], random.Random(2)
    multi_box_prediction = [
        box * 3 + [20, 0, 30, 5, 10, 10, 0, 0, 5, 5, 5, 5],
        [3, 7, 11, 11, 7, 7],
        [0.9, 0.7, 0.95, 0.95, -2, 7],
    ]
    invalid_predictions = [
        None,
        [],
        [[], []],
        [box, None, [1]],
        [box, [20], [1]],
        [box, [1.5], [1]],
        [box, [1], [math.nan]],
        [[0, 0, 1, None], [1], [1]],
    ]
    return [
        *[make_row("twins", multi_box_prediction)] * 2,
        make_row("twins", [[], [], []], "tuned"),
        make_row("none", [box, [11], [0.5]]),
        make_row("root", [box, [11], [0.5]]),
        *[
            make_row(f"invalid{n}", prediction)
            for n, prediction in enumerate(invalid_predictions)
        ],
        # A mix of true and false positives with tied scores, which a score histogram cannot rank.
        *[
            make_row(f"tie{n}", [[0, 0, 10, rng.choice([10, 1])], [17], [0.5]], "tied")
            for n in range(60)
        ],
        {
            "image_key": "walkers/odd/PNGImages/a.png",
            "model": "walker",
            "prediction": [[], [], []],
        },
    ]


@pytest.fixture(scope="module")
def data(new_dataset):
    dataset = (
        new_dataset()
        .add_given("bucket_objects", "detections")
        .add("detections", make_edge_case_detections())
    )
    dataset.add_objects(
        {
            f"photos/odd/v1/Annotations/{name}.xml": xml
            for name, xml in EDGE_CASE_ANNOTATIONS.items()
        }
    )
    return dataset.add_objects(
        {
            f"walkers/odd/{name}": content
            for name, content in EDGE_CASE_PEDESTRIAN_FILES.items()
        }
    )


def read_targets(content: bytes) -> list[tuple] | None:
    def find_children(node, tag: str) -> list:
        return [child for child in node.childNodes if child.nodeName == tag]

    def get_text(node, tag: str) -> str:
        return "".join(
            text_node.data
            for text_node in find_children(find_children(node, tag)[0], "#text")
        ).strip()

    try:
        targets = [
            (
                CLASS_NAMES.index(get_text(obj, "name")),
                [
                    float(get_text(find_children(obj, "bndbox")[0], tag))
                    for tag in ("xmin", "ymin", "xmax", "ymax")
                ],
            )
            for obj in find_children(
                find_children(minidom.parseString(content.decode()), "annotation")[0],
                "object",
            )
        ]
    except (ExpatError, ValueError, IndexError):
        return None
    return targets if np.isfinite([corners for _, corners in targets]).all() else None


@pytest.fixture(scope="module")
def targets(data) -> dict:
    files = {
        key: content
        for key, content in data.objects().items()
        if "/Annotations/" in key
    }
    return {
        key.replace("Annotations", "JPEGImages").replace(".xml", ".jpg"): read_targets(
            xml
        )
        for key, xml in files.items()
    }


@pytest.fixture(scope="module")
def predictions(data) -> dict:
    """Map each valid (model, image) pair to its boxes as (box_no, corners, label, score) tuples."""
    boxes_by_image = {row[:2]: [] for row in to_tuples(data.sql(sql.SERVED_BOXES))}
    for model, key, box_no, *corners, label, score in sorted(
        to_tuples(data.sql(sql.DETECTION_BOXES))
    ):
        boxes_by_image[model, key].append((box_no, corners, label, score))
    return boxes_by_image


def iou(a, b) -> float:
    intersection = max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(
        0, min(a[3], b[3]) - max(a[1], b[1])
    )
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - intersection
    return intersection / union if union > 0 else 0.0


def match_predictions(
    predictions: dict, targets: dict, least_iou: float = 0.5
) -> list[tuple]:
    rows = []
    for (model, key), boxes in predictions.items():
        matched_targets = set()
        for box_no, corners, label, score in (
            boxes if targets.get(key) is not None else ()
        ):
            ious = [iou(corners, target) for _, target in targets[key]]
            best_index = ious.index(max(ious)) if ious else None
            is_tp = (
                label in dict(targets[key])
                and ious[best_index] >= least_iou
                and best_index not in matched_targets
            )
            matched_targets |= {best_index} if is_tp else set()
            rows.append(
                (
                    model,
                    key,
                    box_no,
                    label,
                    score,
                    best_index,
                    max(ious, default=None),
                    is_tp,
                )
            )
    return rows


def evaluate(
    predictions: dict, targets: dict, least_iou: float = 0.5
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected rows for the precision-recall curves and the per-class metrics."""
    target_counts = Counter(
        (model, label)
        for model, key in predictions
        for label, _ in targets.get(key) or ()
    )
    ranked = sorted(
        match_predictions(predictions, targets, least_iou),
        key=lambda row: (-row[4], row[1], row[2]),
    )
    by_class = group_by_key(ranked, lambda row: (row[0], row[3]))
    curves, metrics = [], []
    for (model, label), count in target_counts.items():
        boxes = by_class.get((model, label), [])
        cum_tp = np.cumsum([box[7] for box in boxes]).tolist()
        precisions = [tp / rank for rank, tp in enumerate(cum_tp, 1)]
        points = [
            (
                i + 1,
                box[1],
                box[2],
                box[4],
                cum_tp[i],
                precisions[i],
                cum_tp[i] / count,
                max(precisions[i:]),
            )
            for i, box in enumerate(boxes)
        ]
        curves += [(model, label, *point) for point in points]
        p, r = points[-1][5:7] if points else (0.0, 0.0)
        ap = sum(point[7] for point, box in zip(points, boxes) if box[7]) / count
        metrics.append(
            (
                model,
                label,
                CLASS_NAMES[label],
                count,
                len(boxes),
                p,
                r,
                2 * p * r / (p + r) if p else 0.0,
                ap,
            )
        )
    return curves, [
        (*row, np.mean([other[8] for other in metrics if other[0] == row[0]]))
        for row in metrics
    ]


def suppress(boxes: list[tuple]) -> list[tuple]:
    selected = []
    for box in sorted(boxes, key=lambda box: (-box[3], box[0])):
        selected += (
            [box] if all(iou(box[1], other[1]) <= 0.1 for other in selected) else []
        )
    return selected


def test_parses_annotation_targets_and_reports_invalid_files(
    spark, data, targets, output
):
    expected = [
        (key, n, CLASS_NAMES[label], label, *box)
        for key, image_targets in targets.items()
        for n, (label, box) in enumerate(image_targets or ())
    ]
    assert_rows_equal(jobs.annotation_targets(spark, data.path, output), expected)
    assert len(read_json_lines(f"{output}/bad_files")) == sum(
        image_targets is None for image_targets in targets.values()
    )


@pytest.fixture(scope="module")
def histogram(data, targets) -> Counter:
    return Counter(
        (version, label)
        for version, key, *_ in to_tuples(data.sql(sql.PHOTO_VERSIONS))
        for label, _ in targets[key] or ()
    )


def test_class_histogram(spark, data, histogram):
    expected = [
        (version, name, label, histogram[version, label])
        for version in (0, 1)
        for label, name in enumerate(CLASS_NAMES)
    ]
    assert_rows_equal(jobs.class_histogram(spark, data.path), expected)


def test_boxes_match_reference_sql_and_invalid_predictions_are_reported(
    spark, data, predictions, output
):
    assert_rows_equal(
        jobs.detection_boxes(spark, data.path, output), data.sql(sql.DETECTION_BOXES)
    )
    invalid_keys = {
        (row["model"], row["image_key"]) for row in data.rows("detections")
    } - predictions.keys()
    assert sorted(
        (row["model"], row["image_key"]) for row in read_json_lines(f"{output}/invalid")
    ) == sorted(invalid_keys)


def test_parse_and_pack_prediction_round_trip(spark, data, predictions):
    parsed_df = detections.parse_predictions(
        spark.read.parquet(f"{data.path}/detections.parquet")
    )
    raw = {
        (row["model"], row["image_key"]): row["prediction"]
        for row in data.rows("detections")
    }
    assert_rows_equal(
        parsed_df.withColumn("boxes", detections.pack_prediction(F.col("boxes"))),
        [(*key, raw[key]) for key in predictions],
    )


def test_score_cutoff_matches_reference_sql(spark, data):
    assert_rows_equal(
        jobs.detection_score_cutoff(spark, data.path), data.sql(sql.SERVED_BOXES)
    )


def test_non_max_suppression(spark, data, predictions):
    expected = [
        (*key, box[0], *box[2:], n)
        for key, boxes in predictions.items()
        for n, box in enumerate(suppress(boxes))
    ]
    assert_rows_equal(jobs.detection_overlap_suppression(spark, data.path), expected)


def test_true_positives(spark, data, predictions, targets):
    assert_rows_equal(
        jobs.detection_true_positives(spark, data.path),
        match_predictions(predictions, targets),
    )


@pytest.mark.usefixtures("many_partitions")
def test_pr_curves_and_average_precision(spark, data, predictions, targets, output):
    curves, class_metrics = evaluate(predictions, targets)
    assert_rows_equal(jobs.detection_pr_curve(spark, data.path), curves)
    assert_rows_equal(
        jobs.detection_average_precision(spark, data.path, output), class_metrics
    )
    metrics_by_model = {
        row["model"]: row["metrics"] for row in read_json_lines(f"{output}/metrics")
    }
    for model, rows in group_by_key(class_metrics, lambda row: row[0]).items():
        assert metrics_by_model[model] == pytest.approx(
            {"mAP": rows[0][9]} | {f"AP_{row[2]}": row[8] for row in rows}
        )


def test_approximate_average_precision_is_within_error_bound_with_ties(
    spark, data, predictions, targets
):
    expected = [
        (*row[:2], *row[3:5], round(row[6] * row[3]), *row[8:])
        for row in evaluate(predictions, targets)[1]
    ]
    assert_rows_equal(
        jobs.detection_average_precision_approx(spark, data.path),
        expected,
        absolute=0.01,
    )


def test_model_comparison_uses_only_common_images(
    spark, data, predictions, targets, histogram
):
    common_predictions = {
        key: boxes
        for key, boxes in predictions.items()
        if {("base", key[1]), ("tuned", key[1])} <= predictions.keys()
    }
    class_metrics = {row[:2]: row for row in evaluate(common_predictions, targets)[1]}
    expected = []
    for label, name in enumerate(CLASS_NAMES):
        base = class_metrics.get(("base", label))
        tuned = class_metrics.get(("tuned", label))
        scores = (base[3], base[8], tuned[8]) if base else (0, None, None)
        expected.append((name, *scores, histogram[0, label], histogram[1, label]))
    assert_rows_equal(jobs.detection_model_comparison(spark, data.path), expected)


@pytest.fixture(scope="module")
def pedestrians(data) -> dict:
    boxes_by_mask = {}
    for key, content in data.objects().items():
        if (
            "/PedMasks/" in key
            and (pixels := decode_png(content)) is not None
            and pixels.shape[2] == 1
        ):
            coords = {
                value: np.nonzero(pixels[:, :, 0] == value)
                for value in sorted(set(pixels.ravel().tolist()))[1:]
            }
            boxes_by_mask[key] = {
                value: (xs.min(), ys.min(), xs.max(), ys.max())
                for value, (ys, xs) in coords.items()
            }
    return boxes_by_mask


@pytest.fixture(scope="module")
def pairs(data) -> list[tuple]:
    keys_by_dir = group_by_key(
        (key for key in data.objects() if key.startswith("walkers/")),
        lambda key: tuple(key.split("/")[1:3]),
    )
    rows = []
    for (name, subdir), keys in keys_by_dir.items():
        masks = keys_by_dir.get((name, "PedMasks"), []) + [None] * len(keys)
        for index, (key, mask) in enumerate(
            zip(keys, masks) if subdir == "PNGImages" else ()
        ):
            rows.append(
                (
                    key,
                    name,
                    index,
                    mask,
                    mask
                    == re.sub(r"PNGImages/(.*)\.png$", r"PedMasks/\1_mask.png", key),
                )
            )
    return rows


def test_mask_boxes(spark, data, pedestrians, output):
    expected = [
        (key, value, n, *box, (box[2] - box[0]) * (box[3] - box[1]), 1, 0)
        for key, boxes in pedestrians.items()
        for n, (value, box) in enumerate(boxes.items())
    ]
    assert_rows_equal(jobs.mask_boxes(spark, data.path, output), expected)
    unreadable = {
        key for key in data.objects() if "/PedMasks/" in key
    } - pedestrians.keys()
    assert {
        row["mask_key"] for row in read_json_lines(f"{output}/unreadable")
    } == unreadable


@pytest.mark.usefixtures("many_partitions")
def test_images_pair_with_masks_by_position_and_split_sizes_are_exact(
    spark, data, pairs
):
    rows = to_tuples(jobs.walker_dataset_split(spark, data.path))
    assert_rows_equal([row[:5] for row in rows], pairs)
    for dataset_rows in group_by_key(rows, lambda row: row[1]).values():
        assert (
            sum(row[5] == "train" for row in dataset_rows) == 4 * len(dataset_rows) // 5
        )


def test_pairing_by_name_keeps_unmatched_files(spark, data, pairs):
    masks = {key for key in data.objects() if "/PedMasks/" in key}
    mask_by_image = {
        key: re.sub(r"PNGImages/(.*)\.png$", r"PedMasks/\1_mask.png", key)
        for key, *_ in pairs
    }
    expected = [
        (key.split("/")[1], key, mask if mask in masks else None)
        for key, mask in mask_by_image.items()
    ]
    expected += [
        (mask.split("/")[1], None, mask) for mask in masks - set(mask_by_image.values())
    ]
    assert_rows_equal(jobs.walker_pairs_by_name(spark, data.path), expected)


def test_average_best_iou(spark, data, pairs, pedestrians, predictions):
    best_ious = [
        (
            name,
            key,
            max(
                (iou(box[1], target) for box in suppress(predictions["walker", key])),
                default=0.0,
            ),
        )
        for key, name, _, mask, _ in pairs
        if ("walker", key) in predictions
        for target in pedestrians.get(mask, {}).values()
    ]
    rows_by_dataset = group_by_key(best_ious, lambda row: row[0])
    expected = [
        (
            name,
            len({row[1] for row in rows}),
            len(rows),
            np.mean([row[2] for row in rows]),
        )
        for name, rows in rows_by_dataset.items()
    ]
    assert_rows_equal(jobs.walker_average_best_iou(spark, data.path), expected)


def test_average_precision_of_tied_scores_is_estimated_without_ranking(
    spark, monkeypatch
):
    tp_flags = np.random.default_rng(0).random(20_000) < np.linspace(0.9, 0.1, 20_000)
    rows = [
        ("m", f"{n:05}", [(0, 1, 0.5, is_tp)], [1])
        for n, is_tp in enumerate(tp_flags.tolist())
    ]
    box_type = "struct<box_no: int, label: int, score: float, true_positive: boolean>"
    schema = f"model string, image_key string, matches array<{box_type}>, target_labels array<int>"
    matched_df = create_literal_df(spark, rows, schema)
    envelope = np.maximum.accumulate((tp_flags.cumsum() / np.arange(1, 20_001))[::-1])[
        ::-1
    ]
    monkeypatch.delattr(precision, "with_sequence")
    assert precision.estimate_average_precision(matched_df).first().ap == pytest.approx(
        (envelope * tp_flags).mean(), abs=0.01
    )


def test_pedestrian_detector_uses_all_valid_images_and_reports_the_rest(
    spark, data, pairs, pedestrians, output
):
    objects = data.objects()
    result = jobs.walker_detector_train(spark, data.path, output).collect()
    valid_images = {
        key: list(pedestrians[mask].values())
        for key, _, _, mask, aligned in pairs
        if aligned and mask in pedestrians and decode_png(objects[key]) is not None
    }
    assert sorted(row.image_key for row in result) == sorted(valid_images)
    assert {row["image_key"] for row in read_json_lines(f"{output}/left_out")} == {
        pair[0] for pair in pairs
    } - valid_images.keys()
    for row in result:
        best_ious = [
            max((iou(box, target) for box in row.boxes), default=0)
            for target in valid_images[row.image_key]
        ]
        assert (row.targets, row.iou_sum) == (
            len(best_ious),
            pytest.approx(sum(best_ious)),
        )
        boxes = [
            (box_no, box, 1, score)
            for box_no, (box, score) in enumerate(
                zip(row.boxes, row.scores, strict=True)
            )
        ]
        assert suppress(boxes) == boxes and all(0 <= score <= 1 for score in row.scores)


def test_pedestrian_detector_meets_holdout_iou_threshold(spark, large, output):
    val_rows = (
        jobs.walker_detector_train(spark, large, output)
        .filter("subset = 'val'")
        .collect()
    )
    mean_iou = sum(row.iou_sum for row in val_rows) / sum(
        row.targets for row in val_rows
    )
    assert mean_iou >= 0.75
    assert_rows_equal(
        VersionedTable(spark, f"{output}/validation").read(), [(mean_iou,)]
    )
