"""Strict JSON parsing and serialization that runs entirely in the JVM.

`from_json` alone is too lenient for a change log: it ignores text after the first value, keeps duplicate
keys, coerces numbers through a double, and can't tell the string "1" from the number 1. There are two parsers:

* `parse_plain` is the fast path, a single `from_json` call. It handles typical documents and returns null
  for the rest. `parse_variant` does the same for jobs that need the JSON types.
* `mark_scalars` with `members` is exact, but several times slower. It first rewrites each string as
  `"|text"` and each number as `"digits|"`, so that parsing preserves types and number formatting.

`coalesce(plain, exact)` falls back to the slow path only for rows that need it. The result accepts standard JSON
plus the unquoted numbers NaN, Infinity and -Infinity. For duplicate keys, the last value is kept.

A field's *text* is the content of a string, null for JSON null, and the JSON representation of any other value.
"""

from collections.abc import Mapping
from json import dumps
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    substr,
    substring,
    substring_index,
    to_json,
    transform_keys,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from ordertide.functions.expressions import let, map_lookup

FINITE_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_SCALAR = rf'(?s)"({_STRING_BODY})(?:"|\\?\z)|({FINITE_NUMBER}|NaN|-?Infinity)(?!\s*:)'
_MARKED_SCALAR = rf'(")\|({_STRING_BODY}")|"([^"|]++)\|"'

# Spark's parser reformats numbers, but integers and simple decimal amounts round-trip unchanged.
_ROUND_TRIP_NUMBER = r"(?:0|-?[1-9][0-9]*+|-?(?:0|[1-9][0-9]{0,6})\.[0-9][1-9]?)"
_REFORMATTED_NUMBER = (
    rf"[:,\[]\s*+(?={FINITE_NUMBER}\s*+[,\]}}])(?!{_ROUND_TRIP_NUMBER}[\s,\]}}])"
)

# Spark's parser rejects values nested 1,000 levels deep; a few levels are reserved for the wrapper.
_MAX_NESTING_DEPTH = 990

# Randomly generated so that input data cannot spoof it.
_SENTINEL_KEY = f"k{uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}


def parse_plain(text: Column, fields_ddl: str | None = None) -> Column:
    """Parse `text` as a struct of `fields_ddl`, or as a map of field texts; null unless it is one matching object.

    The text is parsed as the first of two array elements. The second is a sentinel, which ends up at the
    expected index only if the text has no trailing content.
    """
    element_type = (
        f"struct<{fields_ddl}, {_SENTINEL_KEY}: string>"
        if fields_ddl
        else "map<string, string>"
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        elements = wrapper[_SENTINEL_KEY]
        return when(
            wrapper["bad"].isNull() & get(elements, 1)[_SENTINEL_KEY].isNotNull(),
            elements[0],
        )

    return let(
        from_json(
            wrapped,
            f"{_SENTINEL_KEY} array<{element_type}>, bad string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def has_unique_keys(fields: Column) -> Column:
    """Check that a map from `parse_plain` has no duplicate keys. Structs already keep only the last value."""
    keys = map_keys(fields)
    return fields.isNotNull() & (size(array_distinct(keys)) == size(keys))


def preserves_number_format(text: Column) -> Column:
    """Check whether `parse_plain` preserves the formatting of every number in `text`."""
    return ~text.rlike(_REFORMATTED_NUMBER)


def exceeds_max_depth(text: Column) -> Column:
    """Check whether `text` is a single brace-enclosed value with balanced brackets, nested too deeply to parse."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("{", "["), 1).otherwise(-1)
        return array(depth, greatest(acc[1], depth), acc[2] + (depth <= 0).cast("int"))

    def is_too_deep(acc: Column) -> Column:
        depth = acc[0]
        max_depth = acc[1]
        top_level_closes = acc[2]
        return (depth == 0) & (top_level_closes == 1) & (max_depth > _MAX_NESTING_DEPTH)

    brackets = split(
        regexp_replace(text, rf'(?s)"{_STRING_BODY}"?|[^"\[\]{{}}]++', ""), ""
    )
    return text.rlike(r"(?s)\A\s*\{.*\}\s*\z") & aggregate(
        brackets, lit([0, 0, 0]), track_depth, is_too_deep
    )


def mark_scalars(text: Column) -> Column:
    return regexp_replace(text, _SCALAR, '"$2|$1"')


def members(marked: Column) -> Column:
    """Parse a marked object into a map from key to marked value. Return null for non-objects."""

    def deduplicate_keys(parsed: Column) -> Column:
        keys = map_keys(parsed)
        last_entries = F.filter(
            map_entries(parsed),
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry["key"]
            ),
        )
        return transform_keys(
            map_from_entries(last_entries), lambda key, _: substr(key, lit(2))
        )

    return let(parse_plain(marked), deduplicate_keys)


def value_type(marked: Column) -> Column:
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith("|"), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.endswith("|"), "number")
        .otherwise("boolean")
    )


def value_text(marked: Column) -> Column:
    return (
        when(marked.startswith("|"), substr(marked, lit(2)))
        .when(marked.endswith("|"), substring_index(marked, "|", 1))
        .otherwise(regexp_replace(marked, _MARKED_SCALAR, "$1$2$3"))
    )


def parse_marked_object(marked: Column) -> Column:
    """Parse a marked object into a map of field texts. Return null for non-objects."""
    return transform_values(members(marked), lambda _, value: value_text(value))


def document_texts(text: Column) -> Column:
    """Parse a JSON document into a map of field texts. Return null unless `text` is exactly one object."""

    def keep_if_lossless(fields: Column) -> Column:
        return when(has_unique_keys(fields) & preserves_number_format(text), fields)

    return coalesce(
        let(parse_plain(text), keep_if_lossless),
        parse_marked_object(mark_scalars(text)),
    )


def parse_variant(text: Column) -> Column:
    """Parse `text` into element 0 of a variant array, preserving JSON types cheaply; null unless it parses as one value."""
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL_KEY}"]')))
    return let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _SENTINEL_KEY, pair
        ),
    )


def variant_type(value: Column) -> Column:
    json_types = {
        "VOID": "null",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    return coalesce(
        map_lookup(substring_index(schema_of_variant(value), "<", 1), json_types),
        lit("number"),
    )


def json_string(text: Column) -> Column:
    """Serialize `text` as a quoted JSON string, or as JSON null if it is null."""
    array_json = to_json(array(text))
    return substring(array_json, 2, length(array_json) - 2)


def json_object(values: Mapping[str, Column]) -> Column:
    """Build a JSON object from already serialized values, omitting keys whose value is SQL null."""
    pairs = [concat(lit(f"{dumps(key)}:"), value) for key, value in values.items()]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
