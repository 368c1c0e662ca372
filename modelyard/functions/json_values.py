"""Strictly typed access to JSON of any size, independent of session configuration.

``from_json`` alone does not distinguish the string "1" from the number 1, and the variant type supports neither large
documents nor duplicate keys. ``parse_object`` therefore prefixes every string with a marker. A *value* in this module
is either a marker-prefixed string or the JSON text of any other type, so its first character identifies
its type. The accessors return null unless the value has the requested type.

The parser cannot be configured to accept keys longer than 50,000 characters or to return values nested more than 1,000
levels deep. The rare documents that exceed either limit are rewritten to fit: see ``validate_object``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.arrays import index_range, let, array_slice

_STRING_MARKER = "'"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
    "columnNameOfCorruptRecord": "_corrupt",
}

_CLOSED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Group 1 captures everything before the next key longer than 20,000 characters; group 2 captures that key.
_UP_TO_LONG_KEY_PATTERN = rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,20000}}+"|{_CLOSED_STRING_PATTERN}(?!\s*+:))*+)({_CLOSED_STRING_PATTERN})'
_LONG_NAME = "long name"
_LONG_NAMES_VALUE = "value of the long name"
_UP_TO_BRACKET_PATTERN = rf'(?:[^"\[\]{{}}]++|{_CLOSED_STRING_PATTERN})*+[\[\]{{}}]'
_MAX_DEPTH = 900


def from_json_strict(text: Column, sql_type: str) -> Column:
    """Call ``from_json`` accepting only standard JSON, with no limit on string or number length."""
    return F.from_json(text, sql_type, _STRICT_JSON_OPTIONS)


def validate_object(text: Column) -> Column:
    """Return ``text`` in a form the parser accepts if it is exactly one valid JSON object, otherwise null.

    A member with an oversized key is split into two members that hold the key and the value. If nesting is too deep,
    the arrays and objects at depth 900 are validated and then emptied.
    """

    def rewrite_to_fit(document: Column) -> Column:
        rewritten = F.regexp_replace(
            document,
            _UP_TO_LONG_KEY_PATTERN,
            f'$1"{_LONG_NAME}":$2,"{_LONG_NAMES_VALUE}"',
        )
        return let(
            rewritten,
            lambda doc: F.when(
                _is_object_at_any_depth(doc), _truncate_deep_values(doc)
            ),
        )

    return let(
        text,
        lambda document: F.when(_is_object(document), document).otherwise(
            rewrite_to_fit(document)
        ),
    )


def parse_object_fields(text: Column, fields: str) -> Column:
    """Parse ``fields`` from a JSON object into a struct, or null if invalid. Typical documents are parsed only once."""
    schema = f"struct<{fields}, _end: string>"

    def parse(document: Column) -> Column:
        sentinel = F.md5(document)
        wrapped = F.concat(
            F.lit('{"parts":['), document, F.lit(',{"_end":"'), sentinel, F.lit('"}]}')
        )
        fast_path = let(
            from_json_strict(wrapped, f"parts array<{schema}>, _corrupt string"),
            lambda row: F.when(
                row["_corrupt"].isNull() & (F.get(row.parts, 1)["_end"] == sentinel),
                row.parts[0],
            ),
        )
        return F.coalesce(
            fast_path, from_json_strict(validate_object(document), schema)
        )

    return let(text, parse)


def parse_object(text: Column) -> Column:
    """Parse the JSON object in ``text`` into a value. Return null for invalid JSON or any other JSON type."""
    return validate_object(
        F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    )


def get_member(value: Column, name: Column | str) -> Column:
    """Return an object's value for key ``name``, using the last of any duplicates. SQL null means the key is absent."""
    key = F.concat(F.lit(_STRING_MARKER), F.lit(name))
    entries = (
        _parse_entries(value)
        if isinstance(name, str)
        else _merge_long_key_entries(_parse_entries(value))
    )
    matches = F.filter(entries, lambda entry: entry.key == key)
    return F.try_element_at(
        F.transform(matches, lambda entry: _or_json_null(entry.value)), F.lit(-1)
    )


def at(value: Column, path: str) -> Column:
    """Return the value at a JSON path such as ``$.a[0]``. SQL null means absent; a JSON null is returned as a value."""
    for name, index in re.findall(r"\.(\w+)|\[(\d+)\]", path):
        value = get_member(value, name) if name else F.get(list_at(value), int(index))
    return value


def string_at(value: Column, path: str = "$") -> Column:
    return let(
        at(value, path),
        lambda node: F.when(node.startswith(_STRING_MARKER), F.substr(node, F.lit(2))),
    )


def number_at(value: Column, path: str = "$") -> Column:
    # The parser returns a number that overflows a double as "Infinity", including the quotes.
    return F.btrim(at(value, path), F.lit('"')).try_cast("double")


def integer_at(value: Column, path: str = "$", sql_type: str = "bigint") -> Column:
    return at(value, path).try_cast(sql_type)


def boolean_at(value: Column, path: str = "$") -> Column:
    return let(
        at(value, path), lambda node: F.when(node.isin("true", "false"), node == "true")
    )


def list_at(value: Column, path: str = "$") -> Column:
    """Return the JSON array at ``path`` as an array of values."""
    return F.transform(
        from_json_strict(at(value, path), "array<string>"), _or_json_null
    )


def members_at(value: Column, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a map of keys to values, keeping the last value for duplicate keys."""

    def to_indexed_entry(entry: Column, index: Column) -> Column:
        return F.struct(
            F.substr(entry.key, F.lit(2)).alias("name"),
            index,
            _or_json_null(entry.value).alias("value"),
        )

    def to_deduplicated_map(sorted_entries: Column) -> Column:
        deduped = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["name"].eqNullSafe(
                F.get(sorted_entries, i + 1)["name"]
            ),
        )
        return F.map_from_entries(
            F.transform(deduped, lambda entry: F.struct(entry["name"], entry.value))
        )

    entries = _merge_long_key_entries(_parse_entries(at(value, path)))
    return let(
        F.sort_array(F.transform(entries, to_indexed_entry)), to_deduplicated_map
    )


def _or_json_null(value: Column) -> Column:
    return F.coalesce(value, F.lit("null"))


def _parse_entries(value: Column) -> Column:
    return F.map_entries(from_json_strict(value, "map<string,string>"))


def _merge_long_key_entries(entries: Column) -> Column:
    """Merge the two entries that represent a member with an oversized key back into one."""

    def merge(raw_entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            key = F.when(
                entry.key == _LONG_NAMES_VALUE, raw_entries[index - 1].value
            ).otherwise(entry.key)
            return entry.withField("key", key)

        return F.filter(
            F.transform(raw_entries, restore_key), lambda entry: entry.key != _LONG_NAME
        )

    return let(entries, merge)


def _is_object(document: Column) -> Column:
    # The parser ignores content after the first value. Detect it by appending a sentinel the document cannot contain.
    sentinel = F.md5(document)
    parts = from_json_strict(
        F.concat(F.lit("["), document, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
    )
    return document.rlike(r"\A\s*\{") & (F.get(parts, 1) == sentinel)


def _is_object_at_any_depth(document: Column) -> Column:
    """Return whether ``document`` is exactly one valid JSON object, regardless of nesting depth.

    The parser can skip a value of any depth, and only a single value is valid both inside an array and after a key.
    """
    sentinel = F.md5(document)
    is_valid = document.rlike(r"\A\s*\{")
    for template in ('{"skipped":[%s],"mark":"%s"}', '{"skipped":%s,"mark":"%s"}'):
        is_valid &= from_json_strict(
            F.format_string(template, document, sentinel), "mark string"
        ).mark.eqNullSafe(sentinel)
    return is_valid


def _truncate_deep_values(document: Column) -> Column:
    """Empty the arrays and objects at depth ``_MAX_DEPTH`` in a valid JSON document."""

    def truncate(tokens: Column) -> Column:
        # Each token ends with one bracket. Its depth follows from its index and its rank among openers or closers.
        indices = index_range(F.lit(0), F.size(tokens))
        open_indices = F.filter(
            indices, lambda index: F.right(tokens[index], F.lit(1)).isin("[", "{")
        )
        close_indices = F.array_except(indices, open_indices)
        cut_after = F.filter(
            open_indices, lambda index, rank: 2 * rank - index + 1 == _MAX_DEPTH
        )
        resume_at = F.filter(
            close_indices, lambda index, rank: index - 2 * rank == _MAX_DEPTH
        )

        def join_tokens(first: Column, last: Column) -> Column:
            return F.concat_ws(
                "",
                F.right(tokens[first], F.lit(1)),
                array_slice(tokens, first + 1, last + 1),
            )

        return F.zip_with(
            F.array_prepend(resume_at, 0),
            F.array_append(cut_after, F.size(tokens) - 1),
            join_tokens,
        )

    return F.array_join(
        let(
            F.regexp_extract_all(document, F.lit(rf"\G{_UP_TO_BRACKET_PATTERN}"), 0),
            truncate,
        ),
        "",
    )
