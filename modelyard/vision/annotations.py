"""Parse XML object annotations into labelled ground-truth bounding boxes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arithmetic import parse_decimal
from modelyard.functions.arrays import all_finite, index_to_name, name_to_index
from modelyard.functions.arrow_udfs import value_udf
from modelyard.functions.boxes import CORNER_FIELDS
from modelyard.functions.strings import key_matches, strip, decode_utf8

# Object class names, indexed by label.
CLASS_NAMES = (
    "aeroplane",
    "bicycle",
    "bird",
    "boat",
    "bottle",
    "bus",
    "car",
    "cat",
    "chair",
    "cow",
    "diningtable",
    "dog",
    "horse",
    "motorbike",
    "person",
    "pottedplant",
    "sheep",
    "sofa",
    "train",
    "tvmonitor",
)
_CORNER_TAGS = ("xmin", "ymin", "xmax", "ymax")
# Fields are arrays to preserve repeated child elements; only the first occurrence is used.
_OBJECTS_SCHEMA = """object array<struct<
    name: array<string>,
    bndbox: array<struct<xmin: array<string>, ymin: array<string>, xmax: array<string>, ymax: array<string>>>
>>"""

# Regex fragments for simple XML: forbidden characters, leaf text, and whitespace or comments between elements.
_INVALID_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"
_TEXT_PATTERN = (
    rf"(?!\s*+<)(?:[^<>&{_INVALID_XML_CHARS}]++|&(?:amp|lt|gt|quot|apos);)++"
)
_WHITESPACE_OR_COMMENT_PATTERN = (
    rf"(?:[ \t\r\n]++|<!--(?:[^-{_INVALID_XML_CHARS}]++|-(?!-))*+-->)*+"
)
_XML_DECLARATION_PATTERN = (
    r"""<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")? ?\?>"""
)
_MAX_SIMPLE_XML_DEPTH = 5


def create_class_lookup(spark: SparkSession) -> DataFrame:
    """Create a lookup table with one (``label``, ``class_name``) row per class."""
    return spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(CLASS_NAMES))).alias("label", "class_name")
    )


def class_name() -> Column:
    return index_to_name(F.col("label"), CLASS_NAMES).alias("class_name")


def is_plain(xml: Column) -> Column:
    """Check whether an annotation is guaranteed to be well-formed and simple enough for ``from_xml`` to parse correctly.

    On its own, ``from_xml`` accepts any root element, trailing text and tags in any case. This check therefore requires
    lowercase tags without attributes, and each element must contain either child elements or text, as the annotation
    format expects.
    """
    leaf_tags = "|".join(f"<{tag}>" for tag in ("name", *_CORNER_TAGS))
    children = "(?!)"
    for depth in range(_MAX_SIMPLE_XML_DEPTH):
        content = f"(?<!{leaf_tags}){_WHITESPACE_OR_COMMENT_PATTERN}{children}|(?<!<object>|<bndbox>){_TEXT_PATTERN}"
        children = rf"(?:<(?<tag{depth}>[a-z][a-z0-9_]*+)>(?:{content})</\k<tag{depth}>>{_WHITESPACE_OR_COMMENT_PATTERN})++"
    return xml.rlike(
        rf"\A(?:{_XML_DECLARATION_PATTERN})?{_WHITESPACE_OR_COMMENT_PATTERN}<annotation>{_WHITESPACE_OR_COMMENT_PATTERN}{children}</annotation>{_WHITESPACE_OR_COMMENT_PATTERN}\z"
    )


def _parse_objects_jvm(xml: Column) -> Column:
    def extract_fields(element: Column) -> Column:
        box = F.get(element.bndbox, 0)
        return F.array(
            F.get(element["name"], 0), *[F.get(box[tag], 0) for tag in _CORNER_TAGS]
        )

    return F.coalesce(
        F.transform(F.from_xml(xml, _OBJECTS_SCHEMA)["object"], extract_fields),
        F.array(),
    )


def _parse_objects_python(xml: str | None) -> list[list[str | None]] | None:
    """Return each object's name and four box coordinates as raw strings, or None if the XML is not an annotation."""
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None
    if root.tag != "annotation":
        return None
    boxes = ((element, element.find("bndbox")) for element in root.findall("object"))
    return [
        [
            element.findtext("name"),
            *(None if box is None else box.findtext(tag) for tag in _CORNER_TAGS),
        ]
        for element, box in boxes
    ]


def with_targets(rows: DataFrame, xml: Column) -> DataFrame:
    """Add ``targets``, an array of (label, x1, y1, x2, y2). For invalid annotations it is null and ``problem`` is set.

    Simple XML is parsed in the JVM. Only the remaining documents are sent to Python, where a strict parser validates
    them.
    """

    def parse_target(fields: Column) -> Column:
        corners = [
            parse_decimal(strip(fields[index])).alias(name)
            for index, name in enumerate(CORNER_FIELDS, 1)
        ]
        return F.struct(
            name_to_index(strip(fields[0]), CLASS_NAMES).alias("label"), *corners
        )

    def has_invalid_corners(box: Column) -> Column:
        return ~all_finite(F.array(*[box[name] for name in CORNER_FIELDS]))

    validation_error = (
        F.when(
            F.col("targets").isNull(),
            "not well-formed UTF-8 XML with the root 'annotation'",
        )
        .when(
            F.exists("targets", lambda box: box.label.isNull()),
            "an object has no known class",
        )
        .when(
            F.exists("targets", has_invalid_corners),
            "an object lacks four numeric corners",
        )
    )
    jvm_parsed = rows.withColumn(
        "targets", F.when(is_plain(xml), _parse_objects_jvm(xml))
    )
    fallback_fields = value_udf(_parse_objects_python, "array<array<string>>")(
        F.when(F.col("targets").isNull(), xml)
    )
    parsed = jvm_parsed.withColumn(
        "targets", F.transform(F.coalesce("targets", fallback_fields), parse_target)
    )
    return parsed.withColumn("problem", validation_error).withColumn(
        "targets", F.when(F.col("problem").isNull(), F.col("targets"))
    )


def parse_annotation_files(objects: DataFrame) -> DataFrame:
    """Parse each annotation file into ``object_key``, the ``image_key`` it describes, ``targets`` and ``problem``."""
    files = objects.filter(
        key_matches("photos/", r"[^/]+/[^/]+/Annotations/[^/]+\.xml")
    )
    image_key = F.replace(
        F.replace("object_key", F.lit("Annotations"), F.lit("JPEGImages")),
        F.lit(".xml"),
        F.lit(".jpg"),
    )
    return with_targets(files, decode_utf8(F.col("content"))).select(
        "object_key", image_key.alias("image_key"), "targets", "problem"
    )


def bad_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("problem").isNotNull()).select(
        "object_key", F.col("problem").alias("reason")
    )


def explode_targets(files: DataFrame) -> DataFrame:
    """Return one row per target, numbered in document order."""
    targets = files.select(
        "image_key", F.posexplode("targets").alias("target_no", "target")
    ).select("*", "target.*")
    return targets.select(
        "image_key", "target_no", class_name(), "label", *CORNER_FIELDS
    )


def compute_class_histogram(snapshots: Mapping[int, DataFrame]) -> DataFrame:
    """Count objects per class in each given photo table version, using only annotations. Absent classes count as 0."""
    versioned_dfs = [
        photos.select(F.lit(version).alias("version"), "annotations")
        for version, photos in snapshots.items()
    ]
    targets = with_targets(reduce(DataFrame.union, versioned_dfs), F.col("annotations"))
    occurrences = targets.select(
        "version", F.explode("targets.label").alias("label"), F.lit(1).alias("objects")
    )
    zero_counts = create_class_lookup(occurrences.sparkSession).select(
        F.explode(F.lit(list(snapshots))), "label", F.lit(0)
    )
    return (
        occurrences.union(zero_counts)
        .groupBy("version", class_name(), "label")
        .agg(F.sum("objects").alias("objects"))
    )
