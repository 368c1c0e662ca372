from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators.scoring import LinearModel
from modelyard.sources.versioned import VersionedTable
from modelyard.vision import jobs, photos, sql
from modelyard.vision.detector import RegionDetector
from modelyard.vision.regions import propose_regions
from tests.pictures import decode_png, encode_png, make_noise_image
from tests.support import assert_rows_equal, softmax, to_tuples, write_files
from tests.test_detection import evaluate, read_targets

VALIDATION_PHOTOS = sql.TRAINING_PHOTOS.replace("Main/train", "Main/val")

# A synthetic dataset release; some of its images and annotations are deliberately malformed.
EDGE_CASE_RELEASE = {
    "ImageSets/Main/train.txt": "a\n\na\nb\r\nC\nempty\nbare\nlatin\ntiny\n😀",
    "ImageSets/Main/val.txt": "a\n\nempty\nnowhere\na\n",
    **{
        f"JPEGImages/{name}.jpg": encode_png(make_noise_image(1, 5, 9, 3))
        for name in ("a", "a.2", "deep/a", "b", "c", "", "bare", "latin")
    },
    **{
        f"Annotations/{name}.xml": ""
        for name in ("a", "a.2", "deep/a", "b", "c", "", "empty", "tiny", "😀")
    },
    "JPEGImages/empty.jpg": b"",
    "JPEGImages/tiny.jpg": encode_png(make_noise_image(1, 3, 9, 1)),
    "JPEGImages/😀.jpg": b"no picture",
    "Annotations/latin.xml": b"\xe9",
}


@pytest.fixture(scope="module")
def data(new_dataset):
    dataset = new_dataset().add_given("bucket_objects", "model_weights")
    return dataset.add_objects(
        {
            f"photos/odd/v1/{name}": content
            for name, content in EDGE_CASE_RELEASE.items()
        }
    )


def test_load_is_idempotent_and_reports_rejected_rows(spark, data, output):
    for _ in range(2):
        assert_rows_equal(
            jobs.photo_train_table_load(spark, data.path, output),
            data.sql(sql.TRAINING_PHOTOS),
        )
    assert all(
        file.endswith(".gz.parquet")
        for file in VersionedTable(spark, f"{output}/train").read().inputFiles()
    )
    reasons = dict(
        to_tuples(
            VersionedTable(spark, f"{output}/rejected")
            .read()
            .filter(F.col("key").contains("/odd/"))
        )
    )
    assert {key.rpartition("/")[2]: reason for key, reason in reasons.items()} == {
        "empty.jpg": "the picture is empty",
        "bare.jpg": "the annotation is missing",
        "latin.jpg": "the annotation isn't UTF-8",
    }


def test_load_from_directory_matches_load_from_bucket_objects(spark, data, tmp_path):
    files = {
        key: content
        for key, content in data.objects().items()
        if key.startswith("photos/odd/")
    }
    loaded_df = jobs.photo_train_table_load(
        spark, "unused", files=write_files(tmp_path / "a bucket", files)
    )
    assert_rows_equal(
        loaded_df,
        data.sql(f"FROM ({sql.TRAINING_PHOTOS}) WHERE key LIKE 'photos/odd/%'"),
    )


def test_append_is_idempotent_and_preserves_first_version(spark, data, output):
    expected = data.sql(sql.PHOTO_VERSIONS)
    for _ in range(2):
        assert_rows_equal(
            jobs.photo_table_append_version(spark, data.path, output), expected
        )
    table = VersionedTable(spark, f"{output}/train")
    assert set(table.read(0).inputFiles()) < set(table.read(1).inputFiles())


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_in_key_order_and_fetched_by_position(spark, data):
    ordinals_df = jobs.photo_row_ordinals(spark, data.path)
    expected = data.sql(sql.PHOTO_ORDINALS)
    assert_rows_equal(ordinals_df, expected)
    keys_df = ordinals_df.select("key")
    keys = sorted(expected["key"].to_pylist())
    assert to_tuples(photos.row_at(keys_df, ordinals_df, 7)) == [(keys[7], 7)]
    assert_rows_equal(photos.first_rows(keys_df, ordinals_df, 3), zip(keys, range(3)))


def test_validation_sample_has_requested_size_and_writes_sampled_photos(
    spark, data, output
):
    valid_photos = to_tuples(data.sql(VALIDATION_PHOTOS))
    id_by_key = {
        key: (key.split("/")[1], key.split("/")[-1].split(".")[0])
        for key, *_ in valid_photos
    }
    image_sets = {
        key.split("/")[1]: text.decode()
        for key, text in data.objects().items()
        if key.endswith("v1/ImageSets/Main/val.txt")
    }
    candidates = {
        (name, line)
        for name, text in image_sets.items()
        for line in text.split("\n")
        if line
    }

    rows = to_tuples(jobs.photo_val_table_sample(spark, data.path, output, count=10))
    counts = Counter(id_by_key.values())
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*candidate, counts[candidate]) for candidate in candidates],
    )
    sampled_ids = {row[:2] for row in rows if row[3]}
    assert len(sampled_ids) == 10
    assert_rows_equal(
        VersionedTable(spark, f"{output}/val").read().select("key"),
        [(key,) for key in id_by_key if id_by_key[key] in sampled_ids],
    )


@pytest.fixture(scope="module")
def predict(data):
    """Return a reference implementation of the stored detector that scores one grid cell at a time."""
    bias, weights = data.weights("detector")

    def detect(pixels):
        if pixels is None or min(pixels.shape[:2]) < 4:
            return None
        boxes, labels, scores = [], [], []
        ys, xs = ([k * side // 4 for k in range(5)] for side in pixels.shape[:2])
        for (y1, y2), (x1, x2) in itertools.product(
            itertools.pairwise(ys), itertools.pairwise(xs)
        ):
            probabilities = softmax(
                bias
                + pixels[y1:y2, x1:x2].mean(axis=(0, 1)) / 255 * np.ones(3) @ weights
            )
            if probabilities.max() >= 0.5:
                boxes += map(float, (x1, y1, x2, y2))
                labels.append(float(probabilities.argmax()))
                scores.append(probabilities.max())
        return boxes, labels, scores

    return detect


def test_serves_highest_scoring_boxes(spark, data, predict):
    objects, expected = data.objects(), []
    for key, *_ in to_tuples(data.sql(VALIDATION_PHOTOS)):
        if prediction := predict(decode_png(objects[key])):
            boxes = np.reshape(prediction[0], (-1, 4))
            scores = np.float32(prediction[2]).astype(float)
            served_boxes = boxes[np.argsort(-scores, kind="stable")][
                : max(1, sum(scores >= 0.9))
            ]
            expected.append(
                (
                    key,
                    len(boxes),
                    len(served_boxes),
                    served_boxes,
                    max(0, sum(scores >= 0.7) - 1),
                )
            )
    assert_rows_equal(jobs.photo_served_detections(spark, data.path), expected)


def test_batch_inference_scores_every_grid_cell(spark, data, predict):
    objects = data.objects()
    expected = [
        (key, predict(decode_png(objects[key])))
        for key, *_ in to_tuples(data.sql(sql.TRAINING_PHOTOS))
    ]
    assert_rows_equal(
        jobs.photo_batch_inference(spark, data.path), expected, relative=1e-6
    )


def test_batch_inference_accepts_custom_detector(spark, data):
    def detect_full_image(images):
        return [
            [[0, 0, pixels.shape[1], pixels.shape[0]], [1], [1]] for pixels in images
        ]

    predictions = dict(
        to_tuples(
            jobs.photo_batch_inference(spark, data.path, detector=detect_full_image)
        )
    )
    assert predictions["photos/odd/v1/JPEGImages/tiny.jpg"] == (
        (0, 0, 9, 3),
        (1,),
        (1,),
    )
    assert predictions["photos/odd/v1/JPEGImages/😀.jpg"] is None


def test_trained_detector_meets_mean_ap_threshold_on_held_out_photos(
    spark, data, output
):
    runs = jobs.detector_train_and_search(spark, data.path, output).collect()
    trials, (fine_tuned,) = (
        [run for run in runs if run.phase == phase] for phase in ("search", "fine_tune")
    )
    assert sorted(trial.trial_no for trial in trials) == list(range(32))
    best_trial = max(
        trials, key=lambda trial: (trial.rounds, trial.mean_ap, -trial.trial_no)
    )
    published = fine_tuned if fine_tuned.mean_ap > best_trial.mean_ap else best_trial
    assert [run for run in runs if run.best] == [published]
    assert (fine_tuned.trial_no, fine_tuned.table_version) == (best_trial.trial_no, 1)
    assert min(best_trial.mean_ap, fine_tuned.mean_ap) > 0.5

    # Evaluating the latest saved model as a regular detector reproduces the mAP reported by the search.
    detector = RegionDetector(
        LinearModel.load(VersionedTable(spark, f"{output}/detector"), "detector")
    )
    class_metrics_df = jobs.photo_detector_evaluation(spark, data.path, detector)
    assert class_metrics_df.first().mean_ap == pytest.approx(
        published.mean_ap, abs=1e-4
    )


def test_proposes_region_for_each_small_disconnected_object_of_same_colour():
    pixels = np.full((504, 504, 3), 128, np.uint8)
    pixels[10:30, 40:60] = pixels[300:301, 200:201] = pixels[100:140, 100:105] = pixels[
        135:140, 80:105
    ] = (226, 30, 30)
    boxes = propose_regions(pixels)[0].tolist()
    object_boxes = [[40, 10, 60, 30], [80, 100, 105, 140], [200, 300, 201, 301]]
    enclosing_box = [40, 10, 201, 301]
    assert sorted(boxes) == sorted([[0, 0, 504, 504], *object_boxes, enclosing_box])


def test_evaluates_detector_on_validation_list_or_stored_table(
    spark, data, predict, output
):
    objects, boxes, targets = data.objects(), {}, {}
    for key, *_, xml in to_tuples(data.sql(VALIDATION_PHOTOS)):
        if prediction := predict(decode_png(objects[key])):
            corners, labels, scores = (
                np.reshape(prediction[0], (-1, 4)),
                prediction[1],
                np.float32(prediction[2]),
            )
            order = np.argsort(-scores, kind="stable").tolist()
            boxes["detector", key] = [
                (n, corners[n], int(labels[n]), float(scores[n])) for n in order
            ]
            targets[key] = read_targets(xml.encode())
    expected = [row[1:] for row in evaluate(boxes, targets, least_iou=0.15)[1]]
    assert expected[0][-1] > 0.1
    assert_rows_equal(
        jobs.photo_detector_evaluation(spark, data.path, least_iou=0.15), expected
    )
    jobs.photo_val_table_sample(spark, data.path, output, count=100_000)
    table_metrics_df = jobs.photo_detector_evaluation(
        spark, data.path, least_iou=0.15, table=f"{output}/val", version=0
    )
    assert_rows_equal(table_metrics_df, expected)


def test_stored_table_histogram_prunes_image_column_and_ordinals_respect_version(
    spark, data, output, capsys
):
    jobs.photo_table_append_version(spark, data.path, output)
    jobs.class_histogram(spark, "unused", f"{output}/train").explain("formatted")
    assert set(re.findall("ReadSchema: (.*)", capsys.readouterr().out)) == {
        "struct<annotations:string>"
    }
    keys = sorted(data.sql(sql.TRAINING_PHOTOS)["key"].to_pylist())
    ordinals_df = jobs.photo_row_ordinals(spark, "unused", f"{output}/train", 0)
    assert_rows_equal(ordinals_df.select("position", "key"), enumerate(keys))
