from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from modelyard.functions.pictures import normalised_crop
from modelyard.operators.scoring import LinearModel
from modelyard.plans.staging import stage
from modelyard.sources.tables import create_literal_df, read_table
from modelyard.sources.versioned import VersionedTable
from modelyard.versioning.jobs import commit_training_sets
from modelyard.vision import digits, jobs, pets, sql
from modelyard.vision.inference import ImageClassifier
from tests import odd_rows
from tests.pictures import (
    block_features,
    center_crop_features,
    crop_and_normalize,
    decode_png,
    encode_png,
    make_noise_image,
    resize_image,
)
from tests.support import (
    assert_rows_equal,
    group_by_key,
    softmax,
    to_tuples,
    write_files,
)


@pytest.fixture(scope="module")
def data(new_dataset):
    dataset = (
        new_dataset()
        .add_given("repo_files", "bucket_objects", "model_weights")
        .add("repo_files", odd_rows.repo_files())
    )
    shapes = {
        "val/1/rgb": (28, 28, 3),
        "val/1/wide": (28, 29, 1),
        "val/10/1": (28, 28, 1),
        "test/1/1": (28, 28, 1),
    }
    return dataset.add_objects(
        {
            f"digits/odd/{name}.png": encode_png(make_noise_image(0, *shape))
            for name, shape in shapes.items()
        }
    )


@pytest.fixture(scope="module")
def labelled(data) -> list[tuple]:
    """Return a (repo, path, subset, label, content) tuple for each labelled image."""
    contents = {
        (row["repo"], row["path"]): row["content"]
        for row in sorted(data.rows("repo_files"), key=lambda r: r["commit_no"])
    }
    return [
        (*row[:4], contents[row[:2]]) for row in to_tuples(data.sql(sql.PET_LABELS))
    ]


def test_folder_labels_match_reference_sql(spark, data):
    assert_rows_equal(
        jobs.pet_folder_labels(spark, data.path), data.sql(sql.PET_LABELS)
    )


def test_checkout_labels_use_relative_paths_only(spark, tmp_path):
    root = write_files(
        tmp_path / "dogs",
        {
            "images/train/cat.1.jpg": b"x",
            "images/eval/dog.1.jpg": b"",
            "notes.txt": b"x",
        },
    )
    expected = [
        ("/images/train/cat.1.jpg", "train", 1, "cat", 1),
        ("/images/eval/dog.1.jpg", "eval", 0, "dog", 0),
    ]
    assert_rows_equal(
        jobs.pet_folder_labels(spark, "unused", root).drop("repo"), expected
    )


def test_preprocessing_matches_full_image_resize(spark, data, labelled):
    expected = [
        (
            repo,
            path,
            *(
                (None, None)
                if (pixels := decode_png(content)) is None
                else pixels.shape[1::-1]
            ),
            center_crop_features(content),
        )
        for repo, path, _, _, content in labelled
    ]
    assert_rows_equal(jobs.pet_image_preprocess(spark, data.path), expected)


def test_full_center_crop_column_matches_reference(spark):
    pixels = make_noise_image(5, 31, 50, 3)
    ((values,),) = to_tuples(
        spark.range(1).select(pets.full_center_crop(F.lit(encode_png(pixels))))
    )
    assert np.allclose(values, crop_and_normalize(pixels).ravel(), atol=1e-6)


def test_augmented_features_match_reported_crop(spark, data, labelled):
    images = {
        row[:2]: pixels
        for row in labelled
        if row[2] == "train" and (pixels := decode_png(row[4])) is not None
    }
    rows = to_tuples(jobs.pet_image_augment(spark, data.path))
    assert sorted(row[:2] for row in rows) == sorted(images)
    for repo, path, width, height, left, top, flipped, features in rows:
        assert resize_image(images[repo, path]).shape[:2] == (height, width)
        assert 0 <= left <= width - 224 and 0 <= top <= height - 224
        assert np.allclose(
            features,
            block_features(crop_and_normalize(images[repo, path], left, top, flipped)),
        )
    assert abs(sum(row[6] for row in rows) - len(rows) / 2) <= 2.5 * math.sqrt(
        len(rows)
    )
    assert sorted(rows) != sorted(
        to_tuples(jobs.pet_image_augment(spark, data.path, seed=1))
    )


def reference_evaluation(labelled_images: list[tuple], predict_logits) -> list[tuple]:
    rows = []
    for repo, images in group_by_key(
        (row for row in labelled_images if row[2] == "eval"), lambda row: row[0]
    ).items():
        scored = [
            (softmax(predict_logits(content)), label)
            for *_, label, content in images
            if decode_png(content) is not None
        ]
        correct = sum(int(p.argmax() == label) for p, label in scored)
        metrics = (
            (
                correct / len(scored),
                np.mean([-math.log(p[label]) for p, label in scored]),
            )
            if scored
            else (None, None)
        )
        rows.append((repo, len(scored), len(images) - len(scored), correct, *metrics))
    return rows


def test_evaluation_with_stored_model(spark, data, labelled):
    bias, weights = data.weights("pets")
    assert_rows_equal(
        jobs.pet_classifier_evaluation(spark, data.path),
        reference_evaluation(
            labelled, lambda content: bias + center_crop_features(content) @ weights
        ),
    )


def test_evaluation_with_full_crop_model(spark, data, labelled):
    single_pixel_model = ImageClassifier(
        lambda crops: crops[:, ::2, 100, 120] + [0.001, 0], normalised_crop
    )
    expected = reference_evaluation(
        labelled,
        lambda content: crop_and_normalize(decode_png(content))[::2, 100, 120]
        + [0.001, 0],
    )
    assert_rows_equal(
        jobs.pet_classifier_evaluation(spark, data.path, single_pixel_model), expected
    )


def test_empty_training_set_yields_uniform_probabilities(spark, new_dataset):
    rows = [row for row in odd_rows.repo_files() if "/train/" not in row["path"]]
    scored_df = jobs.pet_classifier_train(
        spark, new_dataset().add("repo_files", rows).path
    )
    assert set(to_tuples(scored_df.select("p_dog", "predicted"))) == {(0.5, 0)}


def test_pet_model_meets_holdout_accuracy_threshold(spark, large):
    rows = jobs.pet_classifier_train(spark, large).collect()
    assert all(row.predicted == (row.p_dog < 0.5) for row in rows)
    assert np.mean([row.predicted == row.label for row in rows]) >= 0.75


def test_resumed_training_matches_uninterrupted_training(
    spark, data, new_dataset, output
):
    initial_data = new_dataset().add(
        "repo_files", data.table("repo_files").filter(pc.field("commit_no") <= 2)
    )
    jobs.pet_classifier_continue(spark, initial_data.path, output)
    resumed = to_tuples(jobs.pet_classifier_continue(spark, data.path, output))
    assert_rows_equal(resumed, jobs.pet_classifier_continue(spark, data.path))

    expected = []
    training_sets = group_by_key(
        sorted(to_tuples(commit_training_sets(spark, data.path))), lambda row: row[:2]
    )
    for repo, commits in group_by_key(training_sets, lambda commit: commit[0]).items():
        for version, (previous_commit, current_commit) in enumerate(
            itertools.pairwise([None] + [commit_no for _, commit_no in commits]), 1
        ):
            file_count, train_size = training_sets[repo, current_commit][0][4:6]
            expected.append(
                (
                    repo,
                    current_commit,
                    version,
                    previous_commit,
                    train_size,
                    file_count - train_size,
                )
            )
    assert_rows_equal([row[:6] for row in resumed], expected)
    models_df = VersionedTable(spark, f"{output}/models").read()
    assert (
        models_df.filter("repo = 'odd' AND commit_no = 5").first().version_name == "id5"
    )


def test_incrementally_trained_models_meet_holdout_accuracy_threshold(spark, large):
    runs = [
        run
        for run in jobs.pet_classifier_continue(spark, large).collect()
        if run.accuracy is not None
    ]
    assert (
        np.average(
            [run.accuracy for run in runs], weights=[run.val_files for run in runs]
        )
        >= 0.7
    )


def test_saved_digit_model_scores_only_28x28_grayscale_images(spark, data, output):
    scored_df = jobs.digit_classifier_train(spark, data.path, output)
    model = LinearModel.load(VersionedTable(spark, f"{output}/model"), "digits")
    expected = []
    for key, content in data.objects().items():
        pixels = (
            decode_png(content)
            if key.startswith("digits/") and "/val/" in key and "/10/" not in key
            else None
        )
        if pixels is not None and pixels.shape == (28, 28, 1):
            probabilities = softmax(
                model.bias + (pixels.ravel() / 255 - 0.1307) / 0.3081 @ model.weights
            )
            expected.append(
                (key, int(key.split("/")[3]), probabilities, probabilities.argmax())
            )
    assert_rows_equal(scored_df, expected, absolute=1e-5)


def test_digit_model_meets_holdout_accuracy_threshold(spark, large, output):
    rows = jobs.digit_classifier_train(spark, large, output).collect()
    accuracy = np.mean([row.prediction == row.label for row in rows])
    assert accuracy >= 0.9
    loss = np.mean([-math.log(row.probabilities[row.label]) for row in rows])
    assert_rows_equal(
        VersionedTable(spark, f"{output}/validation").read(), [(loss, accuracy)]
    )


def test_hyperparameter_search_prunes_trials_and_selects_best(spark, large, output):
    trials = jobs.digit_classifier_search(spark, large, output).collect()
    assert sorted(trial.trial_no for trial in trials) == list(range(16))
    assert (
        len(
            {
                trial.learning_rate
                for trial in trials
                if 0.0001 <= trial.learning_rate <= 1
            }
        )
        == 16
    )
    completed_trials = [
        trial
        for trial in trials
        if trial.rounds == max(other.rounds for other in trials)
    ]
    best = min(completed_trials, key=lambda trial: trial.loss)
    assert (
        len(completed_trials) <= 8
        and best.loss < 0.8
        and [trial for trial in trials if trial.best] == [best]
    )

    losses = {
        (row.trial_no, row.rounds): row.loss
        for row in VersionedTable(spark, f"{output}/validations").read().collect()
    }
    for longer, shorter in itertools.permutations(trials, 2):
        assert (
            longer.rounds <= shorter.rounds
            or losses[longer.trial_no, shorter.rounds] <= shorter.loss
        )
    assert LinearModel.load(
        VersionedTable(spark, f"{output}/model"), "digits"
    ).weights.shape == (784, 10)


def test_hyperparameter_search_is_independent_of_partition_count(spark, data):
    examples_df = stage(
        digits.read_examples(read_table(spark, data.path, "bucket_objects"))
    )
    trials_a, trials_b = (
        digits.search(
            stage(examples_df.filter("subset = 'train'").repartition(num_partitions)),
            examples_df.filter("subset = 'val'"),
        )
        for num_partitions in (2, 32)
    )
    assert [trial.number for trial in trials_a] == [trial.number for trial in trials_b]
    assert [trial.loss for trial in trials_a] == pytest.approx(
        [trial.loss for trial in trials_b]
    )


def test_each_saved_model_version_is_scored_independently(spark, new_dataset, output):
    commit = {"repo": "r", "commit_no": 0, "commit_id": "c", "file_type": "FILE"}
    files = {
        "/images/eval/dog.1.jpg": encode_png(make_noise_image(0, 30, 30, 3)),
        "/images/eval/cat.1.jpg": None,
    }
    data = new_dataset().add(
        "repo_files",
        [commit | {"path": path, "content": files[path]} for path in files],
    )
    # Only the bias term is non-zero, so the odds of a cat are 1:3 for version 1 and 4:1 for version 2.
    odds = {(1, "old"): 1 / 3, (2, "new"): 4}
    versions = [
        ("r", *version, [math.log(cat_odds) / 2] + [0.0] * 6)
        for version, cat_odds in odds.items()
    ]
    schema = "repo string, version int, version_name string, weights array<double>"
    VersionedTable(spark, f"{output}/models").append(
        create_literal_df(spark, versions, schema)
    )

    dog_path, cat_path = files
    expected_old = [
        ("r", 1, dog_path, "old", False, 0, 0.75, "dog"),
        ("r", 1, cat_path, "old", False, 1, None, "???"),
    ]
    expected_new = [
        ("r", 2, dog_path, "new", True, 0, 0.2, "cat"),
        ("r", 2, cat_path, "new", True, 1, None, "???"),
    ]
    assert_rows_equal(
        jobs.pet_saved_version_scoring(spark, data.path, output),
        expected_old + expected_new,
    )
    assert_rows_equal(
        jobs.pet_saved_version_scoring(spark, data.path, output, "r", "old"),
        expected_old,
    )
    assert_rows_equal(
        jobs.pet_saved_version_scoring(spark, data.path, output, latest=True),
        expected_new,
    )
    for args, message in (
        (["other"], "no model named 'other'"),
        (["r", "newest"], "no version named 'newest'"),
    ):
        with pytest.raises(LookupError, match=message):
            jobs.pet_saved_version_scoring(spark, data.path, output, *args)


def test_latest_model_versions_meet_eval_accuracy_threshold(spark, large):
    predictions = (
        jobs.pet_saved_version_scoring(spark, large)
        .filter("latest AND p_dog IS NOT NULL")
        .collect()
    )
    assert (
        np.mean([row.reply == pets.PET_CLASS_NAMES[row.label] for row in predictions])
        >= 0.7
    )
