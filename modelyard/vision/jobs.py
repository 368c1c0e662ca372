"""Vision jobs over ``bucket_objects``, ``table_objects``, ``detections``, ``repo_files`` and ``model_weights``.

Images in these tables must be PNG. Jobs that accept ``pictures`` can instead read from a folder with the same
layout. Those images are decoded by Spark's image data source, which also supports JPEG.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import argmax, cross_entropy, softmax
from modelyard.operators.sampling import sample_exactly
from modelyard.operators.scoring import LinearModel, predict_logits
from modelyard.operators.search import select_best_trial, get_final_results
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.staging import resolve_output_folder, stage
from modelyard.sources.exports import write_json
from modelyard.sources.files import read_objects
from modelyard.sources.inventory import INVENTORY_SCHEMA, fetch_objects
from modelyard.sources.tables import create_literal_df, read_table
from modelyard.sources.versioned import VersionedTable
from modelyard.versioning import commits
from modelyard.versioning.snapshots import open_tables
from modelyard.vision import (
    annotations,
    continual,
    detections,
    digits,
    pets,
    photos,
    precision,
    walker_detector,
    walkers,
)
from modelyard.vision.class_history import compute_class_history
from modelyard.vision.detector import DetectorSearch, ValidationSet, with_regions
from modelyard.vision.detector_runs import DetectorRunStore, evaluate_runs
from modelyard.vision.inference import (
    GridCellDetector,
    ImageClassifier,
    ImageModel,
    detect_objects,
)

FIRST_RELEASE, SECOND_RELEASE = "v1", "v2"
FIRST_RUN_NAME = "first"


def _objects(
    spark: SparkSession,
    data: str,
    files: str | None = None,
    inventory: str | None = None,
    *,
    wide: bool = False,
) -> DataFrame:
    if files is None:
        return read_table(spark, data, "bucket_objects", wide=wide)
    if inventory is None:
        return read_objects(spark, files)
    return fetch_objects(spark.read.schema(INVENTORY_SCHEMA).parquet(inventory), files)


def _read_image_objects(
    spark: SparkSession, data: str, pictures: str | None
) -> DataFrame:
    return (
        _objects(spark, data, wide=True)
        if pictures is None
        else read_objects(spark, pictures, decode_pictures=True)
    )


def _select_validation_photos(objects: DataFrame) -> DataFrame:
    return photos.to_table_rows(
        photos.select_subset_photos(objects, FIRST_RELEASE, "val")
    )


def _load_model(spark: SparkSession, data: str, name: str) -> LinearModel:
    return LinearModel.from_table(read_table(spark, data, "model_weights"), name)


def _get_or_create_training_table(
    objects: DataFrame, output_dir: str
) -> VersionedTable:
    """Return the ``train`` table under ``output_dir``, creating it from the first release if it doesn't exist."""
    table = photos.open_gzip_table(objects.sparkSession, f"{output_dir}/train")
    if not table.exists():
        table.overwrite(
            photos.to_table_rows(photos.select_subset_photos(objects, FIRST_RELEASE))
        )
    return table


def _append_second_release(objects: DataFrame, table: VersionedTable) -> int:
    """Append the second release and return the version containing both. A rerun with no new rows adds no version."""
    new_rows = photos.to_table_rows(
        photos.select_subset_photos(objects, SECOND_RELEASE)
    ).join(table.read(), "key", "left_anti")
    latest_version = table.latest_version()
    return (
        latest_version
        if latest_version > 0 and new_rows.isEmpty()
        else table.append(new_rows)
    )


def _load_photo_metadata(
    spark: SparkSession, data: str, table: str | None, versions: Collection[int]
) -> dict[int, DataFrame]:
    """Return (key, image_bytes, annotations) for each requested version of the photo ``table``.

    If no table is given, derive the versions that loading the releases in order would produce. No image data is copied.
    """
    if table is not None:
        return {
            version: photos.to_photo_metadata(
                VersionedTable(spark, table).read(version)
            )
            for version in versions
        }
    releases = (FIRST_RELEASE, SECOND_RELEASE)
    if unknown_versions := set(versions) - set(range(len(releases))):
        raise LookupError(f"the releases make no version {min(unknown_versions)}")
    release_dfs = [
        stage(
            photos.select_subset_photos(_objects(spark, data), release).select(
                "key", "image_bytes", "annotations"
            )
        )
        for release in releases[: max(versions) + 1]
    ]
    return {
        version: reduce(DataFrame.union, release_dfs[: version + 1])
        for version in versions
    }


def photo_train_table_load(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    files: str | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Load the first release's training photos and annotations into the ``train`` table and summarise each row.

    Rejected photos are written to ``rejected`` with a reason. ``files`` is a folder to read instead of the source
    table, and ``inventory`` is a Parquet table of its (object_key, size) rows, which avoids listing the folder.
    """
    output_dir = resolve_output_folder(spark, output, "photos")
    objects = _objects(spark, data, files, inventory)
    table = photos.open_gzip_table(spark, f"{output_dir}/train")
    loaded = table.read(
        table.overwrite(
            photos.to_table_rows(photos.select_subset_photos(objects, FIRST_RELEASE))
        )
    )
    VersionedTable(spark, f"{output_dir}/rejected").overwrite(
        photos.find_rejected_photos(objects, loaded, FIRST_RELEASE)
    )
    image_bytes = F.length("image").cast("bigint").alias("image_bytes")
    return loaded.select(
        "key", image_bytes, F.md5("image").alias("image_md5"), "annotations"
    )


def photo_table_append_version(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    files: str | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Append the second release to the ``train`` table and return row checksums for version 0 and the new version."""
    objects = _objects(spark, data, files, inventory)
    table = _get_or_create_training_table(
        objects, resolve_output_folder(spark, output, "photos")
    )
    checksums = F.md5("image").alias("image_md5"), F.md5("annotations").alias(
        "annotations_md5"
    )
    initial_df, appended_df = (
        table.read(version).select(F.lit(version).alias("version"), "key", *checksums)
        for version in (0, _append_second_release(objects, table))
    )
    return initial_df.unionByName(appended_df)


def photo_val_table_sample(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    count: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Write photos for a deterministic sample of validation IDs to the ``val`` table and return all candidate IDs."""
    objects = _objects(spark, data)
    key_cols = list(photos.PHOTO_KEY)
    candidates = stage(photos.parse_image_ids(objects, FIRST_RELEASE, "val"))
    sampled_ids = sample_exactly(candidates, count, key_cols, seed)
    table = photos.open_gzip_table(
        spark, f"{resolve_output_folder(spark, output, 'photos')}/val"
    )
    table.overwrite(
        photos.to_table_rows(photos.select_photos(objects, sampled_ids, FIRST_RELEASE))
    )

    valid_photos = photos.select_photos(objects, candidates, FIRST_RELEASE)
    counts = valid_photos.groupBy(*key_cols).agg(
        F.count("*").cast("int").alias("photos")
    )
    flagged = candidates.join(counts, key_cols, "left").join(
        sampled_ids.withColumn("chosen", F.lit(True)), key_cols, "left"
    )
    return flagged.fillna({"photos": 0, "chosen": False})


def photo_batch_inference(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    detector: ImageModel | None = None,
    version: int = 0,
    pictures: str | None = None,
) -> DataFrame:
    """Run a detector over one version of the ``train`` table and write its raw output to ``predictions``."""
    output_dir = resolve_output_folder(spark, output, "photos")
    images = (
        _get_or_create_training_table(
            _read_image_objects(spark, data, pictures), output_dir
        )
        .read(version)
        .select("key", "image")
    )
    predictions_table = photos.open_gzip_table(spark, f"{output_dir}/predictions")
    predictions = detect_objects(
        images, detector or GridCellDetector(_load_model(spark, data, "detector"))
    )
    return predictions_table.read(predictions_table.overwrite(predictions))


def _predict_validation_boxes(
    spark: SparkSession, data: str, detector: ImageModel | None, val_df: DataFrame
) -> DataFrame:
    """Return the readable validation photos with their ``annotations`` and predicted ``boxes`` by descending score."""
    predictions = detect_objects(
        val_df, detector or GridCellDetector(_load_model(spark, data, "detector"))
    )
    boxes = detections.sort_by_score(
        detections.unpack_prediction(F.col("prediction"))
    ).alias("boxes")
    readable = predictions.filter(F.col("prediction").isNotNull())
    return readable.select(
        F.lit("detector").alias("model"),
        F.col("key").alias("image_key"),
        "annotations",
        boxes,
    )


def photo_served_detections(
    spark: SparkSession,
    data: str,
    detector: ImageModel | None = None,
    score_threshold: float = detections.SERVED_SCORE,
    pictures: str | None = None,
) -> DataFrame:
    """Return the boxes a detector would serve for each validation photo, sorted by descending score and thresholded."""
    val_df = _select_validation_photos(_read_image_objects(spark, data, pictures))
    return detections.apply_score_thresholds(
        _predict_validation_boxes(spark, data, detector, val_df), score_threshold
    ).drop("model")


def photo_detector_evaluation(
    spark: SparkSession,
    data: str,
    detector: ImageModel | None = None,
    least_iou: float = precision.MATCH_IOU_THRESHOLD,
    table: str | None = None,
    version: int | None = None,
    pictures: str | None = None,
) -> DataFrame:
    """Run a detector on the validation photos and compute its average precision per class.

    Reads the given ``version`` of a photo ``table``, such as ``val``, or all listed validation photos by default.
    """
    if table is None:
        val_df = _select_validation_photos(_read_image_objects(spark, data, pictures))
    else:
        val_df = repartition_if_small(VersionedTable(spark, table).read(version))
    annotated = annotations.with_targets(
        _predict_validation_boxes(spark, data, detector, val_df), F.col("annotations")
    )
    labelled = annotated.filter(F.col("targets").isNotNull())
    return precision.average_precision(precision.match_boxes(labelled, least_iou)).drop(
        "model"
    )


def annotation_targets(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Parse annotation XML into labelled boxes and report invalid files in ``bad_files``."""
    parsed_files = stage(
        annotations.parse_annotation_files(_objects(spark, data, wide=True))
    )
    write_json(
        annotations.bad_files(parsed_files),
        f"{resolve_output_folder(spark, output, 'annotation_targets')}/bad_files",
    )
    return annotations.explode_targets(parsed_files)


def class_histogram(
    spark: SparkSession,
    data: str,
    table: str | None = None,
    versions: Collection[int] = (0, 1),
) -> DataFrame:
    """Count annotated objects per class in the given versions of a photo ``table`` to show class imbalance.

    If no table is given, here and in the jobs below, version 0 is the first release and version 1 is both releases.
    """
    return annotations.compute_class_histogram(
        _load_photo_metadata(spark, data, table, versions)
    )


def photo_row_ordinals(
    spark: SparkSession, data: str, table: str | None = None, version: int = 1
) -> DataFrame:
    """Assign row positions to one version of a photo ``table`` for random access with ``photos.row_at``."""
    return photos.with_row_positions(
        stage(
            _load_photo_metadata(spark, data, table, [version])[version].drop(
                "annotations"
            )
        )
    )


def mask_boxes(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Derive a bounding box for each pedestrian in the instance masks and report corrupt masks in ``unreadable``."""
    masks = stage(walkers.read_masks(_objects(spark, data)))
    write_json(
        walkers.find_unreadable_masks(masks),
        f"{resolve_output_folder(spark, output, 'mask_boxes')}/unreadable",
    )
    return walkers.explode_mask_targets(masks)


def walker_dataset_split(spark: SparkSession, data: str, seed: int = 0) -> DataFrame:
    """Pair pedestrian images and masks by sorted position like a data loader, flag mismatches and split 80/20."""
    return walkers.split_train_val(
        walkers.pair_by_position(_objects(spark, data)), seed
    )


def walker_detector_train(
    spark: SparkSession, data: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a pedestrian detector on images and masks, save it to ``model`` and run it on all valid images.

    Writes the mean best IoU over the validation targets to ``validation`` and the invalid images to ``left_out``.
    """
    output_dir = resolve_output_folder(spark, output, "walker_detector")
    objects = _objects(spark, data)
    pairs = walker_dataset_split(spark, data, seed)
    examples = stage(
        walker_detector.build_examples(objects, pairs, walkers.read_masks(objects))
    )
    write_json(
        examples.filter(F.col("reason").isNotNull()).select("image_key", "reason"),
        f"{output_dir}/left_out",
    )

    valid_examples = examples.filter(F.col("reason").isNull())
    model_table = VersionedTable(spark, f"{output_dir}/model")
    version = walker_detector.train(
        valid_examples.filter(F.col("subset") == "train")
    ).save(model_table, "walker")
    predictions = stage(
        walker_detector.detect(
            valid_examples, LinearModel.load(model_table, "walker", version)
        )
    )
    average_iou = F.try_divide(F.sum("iou_sum"), F.sum("targets")).alias("average_iou")
    VersionedTable(spark, f"{output_dir}/validation").overwrite(
        predictions.filter(F.col("subset") == "val").agg(average_iou)
    )
    return predictions


def walker_pairs_by_name(spark: SparkSession, data: str) -> DataFrame:
    """Pair pedestrian images and masks by file name to find the missing files that misalign positional pairing."""
    return walkers.pair_images_with_masks(_objects(spark, data))


def _load_predictions(spark: SparkSession, data: str) -> DataFrame:
    return detections.parse_predictions(read_table(spark, data, "detections"))


def _load_annotated_predictions(spark: SparkSession, data: str) -> DataFrame:
    return precision.join_ground_truth(
        _load_predictions(spark, data),
        annotations.parse_annotation_files(_objects(spark, data, wide=True)),
    )


def walker_average_best_iou(
    spark: SparkSession, data: str, model: str = "walker"
) -> DataFrame:
    """Compute the average best IoU per set between the detector's retained boxes and the pedestrians in the masks."""
    pairs = walkers.pair_by_position(_objects(spark, data))
    masks = walkers.read_masks(_objects(spark, data))
    return walkers.average_best_iou(
        pairs, masks, _load_predictions(spark, data).filter(F.col("model") == model)
    )


def detection_boxes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Explode raw detector output into one row per box and report malformed predictions in ``invalid``."""
    invalid = detections.find_invalid_predictions(read_table(spark, data, "detections"))
    write_json(
        invalid, f"{resolve_output_folder(spark, output, 'detection_boxes')}/invalid"
    )
    return (
        _load_predictions(spark, data)
        .select(*detections.IMAGE_KEY, F.inline_outer("boxes"))
        .filter(F.col("box_no").isNotNull())
    )


def detection_overlap_suppression(
    spark: SparkSession, data: str, iou_threshold: float = detections.NMS_IOU_THRESHOLD
) -> DataFrame:
    """Apply non-maximum suppression to each image's boxes."""
    nms_boxes = F.posexplode(
        detections.non_max_suppression(F.col("boxes"), iou_threshold)
    ).alias("kept_no", "box")
    nms_df = _load_predictions(spark, data).select(*detections.IMAGE_KEY, nms_boxes)
    return nms_df.select(
        *detections.IMAGE_KEY, "box.box_no", "box.label", "box.score", "kept_no"
    )


def detection_score_cutoff(
    spark: SparkSession, data: str, score_threshold: float = detections.SERVED_SCORE
) -> DataFrame:
    """Apply the serving score threshold to each image's boxes."""
    return detections.apply_score_thresholds(
        _load_predictions(spark, data), score_threshold
    )


def detection_true_positives(
    spark: SparkSession, data: str, least_iou: float = precision.MATCH_IOU_THRESHOLD
) -> DataFrame:
    """Match each predicted box to its best ground-truth box and flag the true positives."""
    return precision.explode_matches(
        precision.match_boxes(_load_annotated_predictions(spark, data), least_iou)
    )


def detection_pr_curve(
    spark: SparkSession, data: str, least_iou: float = precision.MATCH_IOU_THRESHOLD
) -> DataFrame:
    """Compute the precision-recall curve for each model and class, for use in choosing a score threshold."""
    return precision.compute_pr_curves(
        precision.match_boxes(_load_annotated_predictions(spark, data), least_iou)
    )


def detection_average_precision(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    least_iou: float = precision.MATCH_IOU_THRESHOLD,
) -> DataFrame:
    """Compute per-class and mean average precision, writing one record per model to ``metrics``."""
    class_ap = stage(
        precision.average_precision(
            precision.match_boxes(_load_annotated_predictions(spark, data), least_iou)
        )
    )
    write_json(
        precision.build_metrics_records(class_ap),
        f"{resolve_output_folder(spark, output, 'average_precision')}/metrics",
    )
    return class_ap


def detection_average_precision_approx(
    spark: SparkSession, data: str, max_error: float = 0.01
) -> DataFrame:
    """Estimate average precision to within ``max_error`` without sorting the boxes."""
    return precision.estimate_average_precision(
        precision.match_boxes(_load_annotated_predictions(spark, data)), max_error
    )


def detection_model_comparison(
    spark: SparkSession,
    data: str,
    before: str = "base",
    after: str = "tuned",
    table: str | None = None,
    versions: Collection[int] = (0, 1),
) -> DataFrame:
    """Report per-class gains from fine-tuning, with training object counts for ``versions`` of a photo ``table``."""
    histogram = class_histogram(spark, data, table, versions)
    return precision.compare_models(
        _load_annotated_predictions(spark, data), histogram, before, after, versions
    )


def detector_train_and_search(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    trials: int = 32,
    seed: int = 0,
    pictures: str | None = None,
) -> DataFrame:
    """Search detector hyperparameters on version 0 of ``train``, then fine-tune the best model on the next version.

    Returns one row per search trial and one for the fine-tuning run, each with its mean average
    precision on all validation photos. The best trial's model is saved to the ``detector`` table, followed by the
    fine-tuned model only if it performs better. ``best`` flags the model that was saved last.
    """
    output_dir = resolve_output_folder(spark, output, "detector")
    objects = _read_image_objects(spark, data, pictures)
    table = _get_or_create_training_table(objects, output_dir)
    next_version = _append_second_release(objects, table)
    search = DetectorSearch(_select_validation_photos(objects), seed)
    history = search.search(table.read(0), trials)
    best_trial = select_best_trial(history)
    tuned_trial = search.fine_tune(table.read(next_version), best_trial)
    trials_to_save = (
        [best_trial, tuned_trial]
        if tuned_trial.loss < best_trial.loss
        else [best_trial]
    )
    for trial in trials_to_save:
        trial.model.save(VersionedTable(spark, f"{output_dir}/detector"), "detector")

    runs = [("search", 0, trial) for trial in get_final_results(history)] + [
        ("fine_tune", next_version, tuned_trial)
    ]
    return create_literal_df(
        spark,
        [
            (
                phase,
                t.number,
                version,
                t.learning_rate,
                t.weight_decay,
                t.passes,
                1 - t.loss,
                t is trials_to_save[-1],
            )
            for phase, version, t in runs
        ],
        "phase string, trial_no int, table_version int, learning_rate double, weight_decay double, "
        "rounds int, mean_ap double, best boolean",
    )


def snapshot_class_history(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    table: str | None = None,
    version: int | None = None,
    files: str | None = None,
) -> DataFrame:
    """Count objects per class in every version, or the requested one, of the photo tables with transaction logs.

    This shows how appends, deletes and restores affect class balance. ``files`` is a single table's folder to read
    instead of ``table_objects``. Rejected snapshots are written to ``refused``, and the causes to ``faulty_files``.
    """
    output_dir = resolve_output_folder(spark, output, "snapshot_class_history")
    history = compute_class_history(open_tables(spark, data, table, files), version)
    write_json(history.refused, f"{output_dir}/refused")
    write_json(history.faulty_files, f"{output_dir}/faulty_files")
    return history.counts


def snapshot_detector_continue(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    table: str | None = None,
    version: int | None = None,
    files: str | None = None,
    start_from: str | None = None,
    run_name: str = "continued",
) -> DataFrame:
    """Fine-tune a saved detector on the latest table snapshots and score the validation photos with both models.

    Run 1 is the run previously saved as ``start_from`` under ``output``; an unknown name fails the job. If omitted,
    run 1 is trained on version 0 and saved as 'first'. Run 2, saved as ``run_name``, resumes from it on the latest
    readable or the requested ``version``. ``files`` is a single table's folder to read instead of ``table_objects``.
    Each run's folder under ``runs`` reports rejected or skipped inputs. The result is also written to ``predictions``.
    """
    output_dir = resolve_output_folder(spark, output, "snapshot_detector")
    run_store = DetectorRunStore(spark, f"{output_dir}/runs")
    base_run = None if start_from is None else run_store.load(start_from)
    tables = open_tables(spark, data, table, files)
    snapshots = tables.logs.snapshot(version)
    validation_set = ValidationSet(
        _select_validation_photos(_objects(spark, data, wide=True))
    )
    if base_run is None:
        run_store.train(
            FIRST_RUN_NAME,
            tables.read_snapshots(tables.logs.first_snapshots(), with_regions),
            validation_set,
        )
        base_run = run_store.load(FIRST_RUN_NAME)
    run_store.train(
        run_name,
        tables.read_snapshots(snapshots, with_regions),
        validation_set,
        base_run,
    )
    predictions_table = VersionedTable(spark, f"{output_dir}/predictions")
    return predictions_table.read(
        predictions_table.overwrite(
            evaluate_runs([base_run, run_store.load(run_name)], validation_set)
        )
    )


def _load_pet_images(
    spark: SparkSession, data: str, pictures: str | None = None
) -> DataFrame:
    if pictures is None:
        return pets.select_labelled_images(
            read_table(spark, data, "repo_files", wide=True)
        )
    return pets.select_labelled_images(
        pets.read_checkout(spark, pictures, repo=pictures, decode_pictures=True)
    )


def pet_folder_labels(
    spark: SparkSession, data: str, files: str | None = None
) -> DataFrame:
    """Label the images in each repo's latest commit, or in the ``files`` checkout, by both file name and path."""
    listings = (
        read_table(spark, data, "repo_files")
        if files is None
        else pets.read_checkout(spark, files, repo=files)
    )
    return pets.select_labelled_images(listings).drop("content")


def pet_image_preprocess(
    spark: SparkSession, data: str, pictures: str | None = None
) -> DataFrame:
    """Resize, centre-crop and normalise each labelled image, then reduce the crop to 48 block-mean features."""
    return pets.preprocess(
        _load_pet_images(spark, data, pictures).select(*pets.PICTURE, "content")
    )


def pet_image_augment(
    spark: SparkSession, data: str, seed: int = 0, pictures: str | None = None
) -> DataFrame:
    """Augment the training images with a random crop and flip. Pass the epoch as ``seed`` to vary them per epoch."""
    return pets.augment(
        _load_pet_images(spark, data, pictures).filter(F.col("subset") == "train"), seed
    )


def pet_classifier_evaluation(
    spark: SparkSession,
    data: str,
    classifier: ImageModel | None = None,
    pictures: str | None = None,
) -> DataFrame:
    """Evaluate a dog/cat classifier on each repo's evaluation split."""
    eval_df = _load_pet_images(spark, data, pictures).filter(F.col("subset") == "eval")
    return pets.evaluate(
        eval_df, classifier or ImageClassifier(_load_model(spark, data, "pets"))
    )


def pet_classifier_train(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    pictures: str | None = None,
) -> DataFrame:
    """Train a dog/cat classifier on all training splits, save it to ``model`` and score the evaluation splits."""
    examples = stage(
        pets.preprocess(_load_pet_images(spark, data, pictures)).filter(
            F.col("features").isNotNull()
        )
    )
    model_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output, 'pet_classifier')}/model"
    )
    version = pets.train(examples.filter(F.col("subset") == "train")).save(
        model_table, "pets"
    )
    return pets.classify(
        examples.filter(F.col("subset") == "eval"),
        LinearModel.load(model_table, "pets", version),
    )


def pet_classifier_continue(
    spark: SparkSession, data: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Incrementally train each repo's model on each commit's changed images, saving a version per commit to ``models``.

    A rerun with the same output trains only on commits that have no saved version yet.
    """
    listings = read_table(spark, data, "repo_files")
    training_sets = commits.build_training_sets(
        commits.find_changed_files(commits.compute_digests(listings)), seed
    )
    model_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output, 'pet_continual')}/models"
    )
    continual.continue_training(training_sets, listings, model_table)
    return model_table.read().select(*continual.RUN_COLUMNS)


def pet_saved_version_scoring(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    repo: str | None = None,
    version_name: str | None = None,
    latest: bool = False,
) -> DataFrame:
    """Score each repo's evaluation images with every saved version of its model and write the results to ``replies``.

    Uses the versions saved under ``output`` by ``pet_classifier_continue``, running that job first only if
    there are none. ``repo``, ``version_name`` and ``latest`` filter the versions; an unknown name fails the job.
    """
    output_dir = resolve_output_folder(spark, output, "pet_continual")
    model_table = VersionedTable(spark, f"{output_dir}/models")
    replies_table = VersionedTable(spark, f"{output_dir}/replies")
    if not model_table.exists():
        pet_classifier_continue(spark, data, output_dir)
    versions = continual.get_saved_versions(
        model_table.read(), repo, version_name, latest
    )
    eval_df = (
        _load_pet_images(spark, data)
        .filter(F.col("subset") == "eval")
        .withColumn("label", F.col("path_label"))
    )
    eval_df = eval_df if repo is None else eval_df.filter(F.col("repo") == repo)
    return replies_table.read(
        replies_table.overwrite(continual.score_with_versions(eval_df, versions))
    )


def _load_digit_splits(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    examples = stage(digits.read_examples(_objects(spark, data)))
    return examples.filter(F.col("subset") == "train"), examples.filter(
        F.col("subset") == "val"
    )


def digit_classifier_train(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Train a digit classifier, save it to ``model`` and score the validation images.

    Validation loss and accuracy are written to the ``validation`` table.
    """
    output_dir = resolve_output_folder(spark, output, "digit_classifier")
    train_df, val_df = _load_digit_splits(spark, data)
    model_table = VersionedTable(spark, f"{output_dir}/model")
    model = LinearModel.load(
        model_table, "digits", digits.train(train_df).save(model_table, "digits")
    )

    logits, label = F.col("logits"), F.col("label")
    scored = stage(
        val_df.select(
            "object_key",
            label,
            predict_logits(model, F.col("features")).alias("logits"),
        )
    )
    metrics = F.avg(cross_entropy(logits, label)).alias("loss"), F.avg(
        (argmax(logits) == label).cast("int")
    ).alias("accuracy")
    VersionedTable(spark, f"{output_dir}/validation").overwrite(scored.agg(*metrics))
    return scored.select(
        "object_key",
        label,
        softmax(logits).alias("probabilities"),
        argmax(logits).alias("prediction"),
    )


def digit_classifier_search(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    trials: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Search hyperparameters for the digit classifier, stopping underperforming trials early.

    Writes every validation result to the ``validations`` table and saves the best trial's model to ``model``.
    """
    output_dir = resolve_output_folder(spark, output, "digit_search")
    history = digits.search(*_load_digit_splits(spark, data), trials, seed)
    best_trial = select_best_trial(history) if history else None

    def trials_to_df(results: list) -> DataFrame:
        rows = [
            (
                trial.number,
                trial.learning_rate,
                trial.passes,
                trial.loss,
                trial is best_trial,
            )
            for trial in results
        ]
        return create_literal_df(
            spark,
            rows,
            "trial_no int, learning_rate double, rounds int, loss double, best boolean",
        )

    VersionedTable(spark, f"{output_dir}/validations").overwrite(trials_to_df(history))
    if best_trial is not None:
        best_trial.model.save(VersionedTable(spark, f"{output_dir}/model"), "digits")
    return trials_to_df(get_final_results(history))
