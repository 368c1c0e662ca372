"""Parity tests for the two annotation XML parsers. All files are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from modelyard.functions.strings import decode_utf8
from modelyard.sources.tables import create_literal_df, read_table
from modelyard.vision import annotations
from tests.support import assert_rows_equal
from tests.test_detection import make_annotation_xml, xml_object

INSERTIONS = [
    *(
        " ",
        "\r\n",
        "x",
        "&amp;",
        "&",
        "&#100;",
        "]]>",
        "\x01",
        "\uffff",
        "\u2003",
        "😀",
    ),
    *("<![CDATA[1]]>", "<?pi?>", '<a b="1">1</a>'),
    *(
        "<!-- <object> -->",
        "<!-- a -- b -->",
        "<!--->",
        '<?xml version="1.0"?>',
        "<a>",
        "</a>",
        "<a>1</b>",
        "<a/>",
    ),
    *(
        "<name>cat</name>",
        "<Name>cat</Name>",
        "<name> </name>",
        "<name><a>cat</a></name>",
        "<xmin> 7 </xmin>",
    ),
    *(
        "<object>x</object>",
        "<object></object>",
        "<bndbox>1</bndbox>",
        "<bndbox><a>1</a></bndbox>",
        "<a:b>1</a:b>",
    ),
    *(
        "<annotation>x</annotation>",
        "<a><a><a>1</a></a></a>",
        f"<part>{xml_object('cow')}</part>",
        xml_object("bus"),
    ),
]


def test_jvm_parser_matches_strict_parser_on_plain_xml(spark, monkeypatch):
    rng, rows = random.Random(0), []
    for _ in range(6000):
        tokens = re.split(
            "(?=<)|(?<=>)",
            make_annotation_xml(xml_object("dog", 1, 2.5), xml_object("cat")),
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(tokens) + 1)
            tokens[index : index + rng.choice([0, 0, 0, 1, 3])] = [
                rng.choice(INSERTIONS)
            ]
        rows.append(("".join(tokens),))
    files_df = create_literal_df(spark, rows, "xml string")
    xml = F.col("xml")
    assert 400 < files_df.filter(annotations.is_plain(xml)).count() < 2000
    with_fast_path_df = annotations.with_targets(files_df, xml)
    monkeypatch.setattr(annotations, "is_plain", lambda _: F.lit(False))
    assert_rows_equal(
        with_fast_path_df, annotations.with_targets(files_df, xml).toArrow()
    )


def test_valid_sample_files_parse_without_python_udf(spark, given, monkeypatch):
    objects_df = read_table(spark, str(given), "bucket_objects")
    valid_rows = (
        annotations.parse_annotation_files(objects_df)
        .filter("problem IS NULL")
        .toArrow()
    )
    monkeypatch.setattr(annotations, "value_udf", lambda *_: lambda xml: F.lit(None))
    assert_rows_equal(
        annotations.parse_annotation_files(objects_df).filter("problem IS NULL"),
        valid_rows,
    )
    assert objects_df.filter(
        annotations.is_plain(decode_utf8(F.col("content")))
    ).count() >= len(valid_rows)
