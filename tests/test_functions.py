from __future__ import annotations

import math
import struct
import sys
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.functions import arithmetic, arrays, pictures, png, strings
from tests.pictures import (
    PNG_SIGNATURE,
    block_features,
    encode_png_chunk,
    crop_and_normalize,
    encode_png,
    make_noise_image,
)
from tests.support import assert_rows_equal


@settings(deadline=None, database=None)
@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.sampled_from([1, 3]),
    st.lists(st.integers(0, 4), min_size=1, max_size=9),
)
def test_png_round_trips_with_every_filter_type(height, width, channels, filters):
    pixels = make_noise_image(sum(filters), height, width, channels)
    assert np.array_equal(png.decode(encode_png(pixels, filters)), pixels)


def test_decode_returns_none_for_truncated_or_corrupt_png():
    content = encode_png(make_noise_image(0, 3, 4, 3))
    for offset in range(len(content)):
        assert png.decode(content[:offset]) is None
        assert (
            png.decode(
                content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
            )
            is None
        )


@pytest.mark.parametrize(
    ("depth", "colour_type", "interlaced", "raw", "readable"),
    [
        (8, 0, 0, b"\0ab", True),
        (16, 0, 0, b"\0aabb", False),
        (8, 3, 0, b"\0ab", False),
        (8, 0, 1, b"\0ab", False),
        (8, 0, 0, b"\0a", False),
        (8, 0, 0, b"\0abc", False),
        (8, 0, 0, b"\5ab", False),
    ],
)
def test_decode_rejects_unsupported_or_malformed_png(
    depth, colour_type, interlaced, raw, readable
):
    header = struct.pack(">IIBBBBB", 2, 1, depth, colour_type, 0, 0, interlaced)
    compressed = zlib.compress(raw)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"a\0b"),
        (b"IDAT", compressed[:3]),
        (b"IDAT", compressed[3:]),
        (b"IEND", b""),
    ]
    assert (
        png.decode(
            PNG_SIGNATURE + b"".join(encode_png_chunk(*chunk) for chunk in chunks)
        )
        is not None
    ) == readable


@settings(deadline=None, database=None, max_examples=20)
@given(
    st.integers(60, 400),
    st.integers(60, 400),
    st.integers(0, 16),
    st.integers(0, 16),
    st.booleans(),
)
def test_crop_and_block_means_match_resize_then_crop_reference(
    height, width, left, top, flipped
):
    pixels = make_noise_image(0, height, width, 3)
    crop = pictures.Crop(left, top, flipped)
    expected = crop_and_normalize(pixels, left, top, flipped)
    assert np.allclose(pictures.normalised_crop(pixels, crop), expected)
    assert np.allclose(pictures.block_means(pixels, crop), block_features(expected))


def test_whitespace_constant_covers_all_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(strings.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_column_expression_edge_cases(spark, ansi):
    lit = F.lit
    extreme_logits = F.lit([1e308, 1e308, -1e308])
    cases = [
        (arithmetic.float_divide(lit(0), lit(0)), math.nan),
        (arithmetic.float_divide(lit(-2), lit(0)), -math.inf),
        (arithmetic.float_divide(lit(None), lit(0)), None),
        (arithmetic.floor_divide(lit(-1), 60), -1),
        (arithmetic.ceil_divide(lit(2**60 + 1), 2), 2**59 + 1),
        (arithmetic.is_finite(lit(math.nan)), False),
        (arithmetic.parse_decimal(lit("1d")), None),
        (arrays.argmax(extreme_logits), 0),
        (arrays.softmax(extreme_logits), [0.5, 0.5, 0.0]),
        (arrays.cross_entropy(extreme_logits, lit(1)), math.log(2)),
        (arrays.pad(lit([1, 2, 3]), 2), [1, 2, 3]),
        (arrays.name_to_index(lit("c"), ("a", "b")), None),
        (strings.stem(lit("a.b/c.d.jpg")), "c"),
        (strings.decode_utf8(lit(b"\xe9")), None),
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        result_df = spark.range(1).select(
            *[column.alias(f"c{n}") for n, (column, _) in enumerate(cases)]
        )
        assert_rows_equal(result_df, [[expected for _, expected in cases]])
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
