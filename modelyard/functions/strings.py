"""Expressions over text, paths and object keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def whole(pattern: str) -> str:
    """Anchor a regular expression so that it must match the entire string, including line breaks."""
    return rf"(?s)\A(?:{pattern})\z"


def glob_to_regex(glob: str) -> str:
    """Convert a glob pattern to a regular expression. Supports ``*``, ``?``, ``[a-z]`` and ``{a,b}``."""

    def translate_token(token: str) -> str:
        if len(token) == 1:
            return {"*": ".*", "?": "."}.get(token, re.escape(token))
        if token.startswith("{"):
            return f"(?:{'|'.join(map(glob_to_regex, token[1:-1].split(',')))})"
        return token.replace("[!", "[^")

    return "".join(map(translate_token, re.findall(r"(?s)\{[^}]*}|\[[^]]+]|.", glob)))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(content.cast("string"))


def remove_ascii_punctuation(text: Column) -> Column:
    """Remove every visible ASCII character that is not alphanumeric."""
    return F.regexp_replace(text, r"\p{Punct}", "")


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def stem(path: Column) -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(file_name(path), ".", 1)


def path_segment(path: Column, position: int) -> Column:
    """Return the path segment at the one-based ``position``, or an empty string if out of range."""
    return F.split_part(path, F.lit("/"), F.lit(position))


def key_matches(prefix: str, suffix_pattern: str) -> Column:
    """Match ``object_key`` against ``prefix`` followed by ``suffix_pattern``. The prefix is pushed down to the scan."""
    key = F.col("object_key")
    return key.startswith(prefix) & key.rlike(whole(rf"\Q{prefix}\E{suffix_pattern}"))
