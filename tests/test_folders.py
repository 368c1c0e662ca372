"""Tests for jobs that read raw directories via an inventory or Spark's image source. All images are synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from modelyard.sources.files import read_objects
from modelyard.sources.inventory import fetch_objects, build_inventory
from modelyard.sources.versioned import VersionedTable
from modelyard.vision import jobs
from tests.pictures import center_crop_features, encode_png, make_noise_image
from tests.support import assert_rows_equal, write_files
from tests.test_detection import make_annotation_xml, xml_object

GRADIENT_PNG = encode_png(
    np.stack([*np.mgrid[0:160:4, 0:240:4], np.full((40, 60), 200)], axis=2)
)


@pytest.fixture(scope="module")
def jpeg(spark) -> bytes:
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    image_io.write(
        image_io.read(java_io.ByteArrayInputStream(GRADIENT_PNG)),
        "jpg",
        sink := java_io.ByteArrayOutputStream(),
    )
    return bytes(sink.toByteArray())


def make_photo_files(subset: str, **images: bytes) -> dict[str, bytes]:
    files = {f"ImageSets/Main/{subset}.txt": "\n".join(images).encode()}
    for name, content in images.items():
        files[f"JPEGImages/{name}.jpg"] = content
        files[f"Annotations/{name}.xml"] = make_annotation_xml(
            xml_object("dog", 0, 0, 60, 40)
        ).encode()
    return {f"photos/own/v1/{name}": content for name, content in files.items()}


def test_inventory_is_built_and_fetched_on_executors(spark, tmp_path, capsys):
    contents = {
        "top": b"1",
        "a/b c+%20.gz": b"22",
        "a/deep/er/empty": b"",
        **{f"many/{n}": b"x" for n in range(40)},
    }
    root = write_files(
        tmp_path / "my bucket", contents | {"_hidden/x": b"", "a/.crc": b""}
    )
    inventory_df = build_inventory(spark, root)
    assert_rows_equal(
        inventory_df, [(key, len(content)) for key, content in contents.items()]
    )
    Path(root, "top").unlink()
    assert_rows_equal(
        fetch_objects(inventory_df, root), (contents | {"top": None}).items()
    )

    fetch_objects(inventory_df, root).select("object_key").explain()
    objects_df = read_objects(spark, root).filter("object_key LIKE 'a/%'")
    objects_df.explain()
    plans = capsys.readouterr().out
    assert "LocalTableScan" not in plans and "Python" not in plans
    assert_rows_equal(objects_df, [("a/b c+%20.gz", b"22"), ("a/deep/er/empty", b"")])


def test_loads_photos_from_inventory_and_rejects_empty_files(spark, tmp_path, output):
    root = write_files(
        tmp_path / "bucket", make_photo_files("train", a=GRADIENT_PNG, b=b"")
    )
    inventory_path = str(tmp_path / "inventory")
    build_inventory(spark, root).write.parquet(inventory_path)
    loaded_df = jobs.photo_train_table_load(
        spark, "unused", output, root, inventory_path
    )
    assert_rows_equal(
        loaded_df.select("key", "image_bytes"),
        [("photos/own/v1/JPEGImages/a.jpg", len(GRADIENT_PNG))],
    )
    rejected_df = VersionedTable(spark, f"{output}/rejected").read()
    assert_rows_equal(
        rejected_df, [("photos/own/v1/JPEGImages/b.jpg", "the picture is empty")]
    )


def test_image_source_decodes_jpeg_and_matches_reference_png_crops(
    spark, tmp_path, jpeg
):
    exact_cases = {
        "rgb": encode_png(make_noise_image(0, 30, 45, 3), (4, 1)),
        "grey": encode_png(make_noise_image(1, 33, 20, 1)),
    }
    exact_cases |= {"text": b"no picture", "empty": b""}
    rgba_pixels = make_noise_image(2, 9, 9, 4)
    files = exact_cases | {"jpeg": jpeg, "alpha": encode_png(rgba_pixels)}
    root = write_files(
        tmp_path,
        {f"images/train/{name}.jpg": content for name, content in files.items()},
    )
    features = {
        Path(row.path).stem: row.features
        for row in jobs.pet_image_preprocess(spark, "unused", root).collect()
    }
    assert jpeg.startswith(b"\xff\xd8") and features.pop("jpeg") == pytest.approx(
        center_crop_features(GRADIENT_PNG), abs=0.02
    )
    exact_cases["alpha"] = encode_png(rgba_pixels[:, :, :3])
    assert_rows_equal(
        features.items(),
        [
            (name, center_crop_features(content))
            for name, content in exact_cases.items()
        ],
    )


def test_evaluates_detector_on_jpeg_directory(spark, tmp_path, jpeg):
    def predict_full_image_dog_box(images):
        return [
            [[0, 0, pixels.shape[1], pixels.shape[0]], [11], [1]] for pixels in images
        ]

    root = write_files(
        tmp_path, make_photo_files("val", a=jpeg, b=GRADIENT_PNG, c=b"no picture")
    )
    class_metrics_df = jobs.photo_detector_evaluation(
        spark, "unused", predict_full_image_dog_box, pictures=root
    )
    assert_rows_equal(
        class_metrics_df.select("class_name", "targets", "ap"), [("dog", 2, 1.0)]
    )
