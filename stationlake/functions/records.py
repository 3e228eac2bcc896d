"""Strict parsing and serialization of JSON records using native column expressions.

A record format is a `StructType` built with `field`. `from_json` alone cannot enforce one: it
treats a missing key as null, coerces a number to a string and a bare object to an array, and
ignores trailing text. The text is therefore parsed to a variant, which preserves those differences.

The expression for a full record format is large, so it is built once per process and cached.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from stationlake.functions.columns import ColumnOrName, column, let
from stationlake.functions.numbers import NUMBER_PATTERN, whole_number
from stationlake.functions.times import UTC_TIMESTAMP_PATTERN, parse_time

# Field name used to report issues that apply to an entire payload or element.
ROOT_PATH = "$"

# Patterns for JSON literals that `from_json` and `read_value` parse identically.
_FAST_PATH_PATTERNS = {
    StringType(): r'"[^"\\\x00-\x1f]*+"',
    LongType(): r"-?+(?:0|[1-9]\d{0,17}+)",
    DoubleType(): r"-?+(?:0|[1-9]\d{0,17}+)(?:\.\d{1,18}+)?+",
    TimestampType(): f'"{UTC_TIMESTAMP_PATTERN}"',
}

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def field(
    name: str,
    data_type: DataType,
    *,
    nullable: bool = False,
    optional: bool = False,
    alias: str | None = None,
    bounds: tuple[float, float] | None = None,
) -> StructField:
    """Declare a field of a record format.

    A `nullable` key must be present but may be null; an `optional` one may also be absent.
    `alias` is a fallback key, read when `name` is absent. `bounds` are inclusive.
    """
    rules = {"optional": optional, "alias": alias, "bounds": bounds and list(bounds)}
    metadata = {rule: value for rule, value in rules.items() if value}
    return StructField(name, data_type, nullable or optional, metadata)


def write_json(value: ColumnOrName) -> Column:
    """Serialize to JSON with explicit nulls and UTC timestamps at microsecond precision."""
    return F.to_json(value, _WRITE_OPTIONS)


def parse_json(text: ColumnOrName) -> Column:
    """Parse text or bytes to a variant; return null unless it is exactly one UTF-8 JSON value.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel, which is the second element only if the input is valid.
    """
    text = column(text).cast("string")
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    value = let(
        json_elements(F.try_parse_json(wrapped)),
        lambda parts: F.when(
            (F.array_size(parts) == 2)
            & (F.get(parts, 1).try_cast("bigint") == sentinel),
            parts[0],
        ),
    )
    return F.when(F.is_valid_utf8(text), value)


def split_json_array_field(text: ColumnOrName, key: str) -> Column:
    """Split the array under `key` of a JSON object, returning a struct of `is_json` and `elements`.

    A variant is limited to 128 MiB. The text is streamed and each element becomes its own variant,
    so the text may be as long as any string. Trailing text is detected as in `parse_json`.
    """
    text = column(text).cast("string")
    sentinel = F.to_json(F.struct(F.array(F.xxhash64(text)).alias(key)))
    utf8_text = F.when(F.is_valid_utf8(text), text)
    wrapped = F.concat(F.lit("["), utf8_text, F.lit(","), sentinel, F.lit("]"))

    def parse_wrapped(
        element_ddl: str, serialize: Callable[[Column], Column]
    ) -> Column:
        return let(
            F.from_json(wrapped, f"array<{element_ddl}>", _STRICT_OPTIONS),
            lambda parts: F.when(
                (F.array_size(parts) == 2) & (serialize(F.get(parts, 1)) == sentinel),
                parts,
            ),
        )

    def build_result(elements: Column) -> Column:
        is_json = (
            elements.isNotNull()
            | parse_wrapped("string", lambda part: part).isNotNull()
        )
        return F.struct(is_json.alias("is_json"), elements.alias("elements"))

    return let(
        parse_wrapped(f"struct<{key}: array<variant>>", F.to_json)[0][key], build_result
    )


def json_elements(value: Column) -> Column:
    """Return the elements of a variant array, or null if the variant is not an array."""
    return value.try_cast("array<variant>")


def read_value(value: Column, data_type: DataType) -> Column:
    """Convert a variant to `data_type`, returning null if it is null or invalid for that type.

    Numbers may be quoted, and integers may be written like 80.0. Strings and booleans are never
    coerced from other JSON types. One invalid element or field nulls the entire array or record.
    """
    match data_type:
        case StringType() | BooleanType():
            type_matches = F.schema_of_variant(value) == data_type.typeName().upper()
            return F.when(type_matches, value.try_cast(data_type))
        case DoubleType():
            return let(_extract_number_text(value).try_cast("double"), _finite_number)
        case LongType():
            return let(_extract_number_text(value), whole_number)
        case TimestampType():
            return let(value.try_cast("string"), parse_time)
        case ArrayType():
            return let(read_elements(value, data_type.elementType), _null_if_any_null)
        case StructType():
            return let(
                _extract_members(value, data_type),
                lambda members: _read_record(members, data_type),
            )
    raise TypeError(f"a record format cannot hold {data_type.simpleString()}")


def read_elements(value: Column, element_type: DataType) -> Column:
    """Convert a variant array to a typed array, replacing invalid elements with null."""
    return F.transform(
        json_elements(value), lambda element: read_value(element, element_type)
    )


@cache
def read_record(name: str, record_format: StructType) -> Column:
    """Convert a variant column to records, returning null where a value violates the format."""
    return read_value(F.col(name), record_format)


@cache
def read_array(name: str, record_format: StructType) -> Column:
    """Parse a string or binary column as a JSON array of records.

    Returns a struct of `is_json` and `records`. `records` is null if the input is not an array,
    and contains null in place of each invalid element.
    """
    text = F.col(name).cast("string")

    def build_result(value: Column, records: Column) -> Column:
        return F.struct(value.isNotNull().alias("is_json"), records.alias("records"))

    slow_path = let(
        parse_json(text),
        lambda value: build_result(value, read_elements(value, record_format)),
    )
    return let(
        _read_array_fast_path(text, record_format),
        lambda records: F.when(
            records.isNotNull(), build_result(records, records)
        ).otherwise(slow_path),
    )


@cache
def array_issues(name: str, record_format: StructType, allow_many: bool) -> Column:
    """Return all schema violations in a JSON array of records, as (`field`, `issue`) structs.

    Payload issues are 'not_json', 'not_array' and 'wrong_length'; an element may be 'not_object'.
    Field issues are 'missing', 'null_value' (if not nullable), 'wrong_type' and 'unknown_key'.
    """
    text = F.col(name).cast("string")

    def has_valid_length(elements: Column) -> Column:
        size = F.array_size(elements)
        return (size >= 1) if allow_many else (size == 1)

    def find_element_issues(elements: Column) -> Column:
        issues = F.flatten(
            F.transform(elements, lambda item: _find_record_issues(item, record_format))
        )
        length_issue = F.when(
            ~has_valid_length(elements), _issue_struct(ROOT_PATH, "wrong_length")
        )
        return F.array_compact(F.array_append(issues, length_issue))

    def find_payload_issues(value: Column) -> Column:
        issue_type = F.when(value.isNull(), "not_json").otherwise("not_array")
        return F.coalesce(
            let(json_elements(value), find_element_issues),
            F.array(_issue_struct(ROOT_PATH, issue_type)),
        )

    passes_fast_path = has_valid_length(_read_array_fast_path(text, record_format))
    return F.when(passes_fast_path, F.array()).otherwise(
        let(parse_json(text), find_payload_issues)
    )


def _find_record_issues(element: Column, record_format: StructType) -> Column:
    def find_field_issue(members: Column, item: StructField) -> Column:
        value = _get_member(members, item)
        issue_type = (
            F.when(_is_allowed_null(value, item), None)
            .when(value.isNull(), "missing")
            .when(F.is_variant_null(value), "null_value")
            .when(_read_field(value, item).isNull(), "wrong_type")
        )
        return _issue_struct(item.name, issue_type)

    def find_object_issues(members: Column) -> Column:
        field_issues = F.array(
            *(find_field_issue(members, item) for item in record_format)
        )
        unknown_keys = F.array_except(
            F.map_keys(members), F.lit(_get_known_keys(record_format))
        )
        return F.concat(
            F.filter(field_issues, lambda issue: issue["issue"].isNotNull()),
            F.transform(unknown_keys, lambda key: _issue_struct(key, "unknown_key")),
        )

    members = element.try_cast("map<string,variant>")
    return F.coalesce(
        let(members, find_object_issues),
        F.array(_issue_struct(ROOT_PATH, "not_object")),
    )


def _issue_struct(field_name: Column | str, issue_type: Column | str) -> Column:
    return F.struct(F.lit(field_name).alias("field"), F.lit(issue_type).alias("issue"))


def _read_array_fast_path(text: Column, record_format: StructType) -> Column:
    """Parse a payload in canonical form; return null for any other payload, valid or not.

    Nearly all payloads have exactly the declared keys, in order, with simple literals. One regex
    verifies that, and `from_json` then parses them several times faster than per-value validation.
    """
    if not all(map(_supports_fast_path, record_format)):
        return F.lit(None).cast(ArrayType(record_format))

    def join_tokens(*tokens: str) -> str:
        return r"[ \t\r\n]*+".join(tokens)

    def member_pattern(item: StructField) -> str:
        value_pattern = _FAST_PATH_PATTERNS[item.dataType] + (
            "|null" if item.nullable else ""
        )
        return join_tokens(f'"{re.escape(item.name)}"', ":", f"(?:{value_pattern})")

    record_pattern = join_tokens(
        r"\{", join_tokens("", ",", "").join(map(member_pattern, record_format)), r"\}"
    )
    array_pattern = join_tokens(
        r"\A",
        r"\[",
        f"{record_pattern}(?:{join_tokens('', ',', record_pattern)})*+",
        r"\]",
        r"\z",
    )
    records = F.when(
        F.is_valid_utf8(text) & text.rlike(array_pattern),
        F.from_json(text, ArrayType(record_format)),
    )
    # An invalid calendar date matches the pattern but is parsed as null.
    timestamp_fields = [
        item.name for item in record_format if item.dataType == TimestampType()
    ]

    def null_if_invalid_timestamps(parsed: Column) -> Column:
        checks = (F.forall(parsed[name], F.isnotnull) for name in timestamp_fields)
        return F.when(reduce(operator.and_, checks, F.lit(True)), parsed)

    return let(records, null_if_invalid_timestamps)


def _supports_fast_path(item: StructField) -> bool:
    is_nullable_timestamp = item.nullable and item.dataType == TimestampType()
    return (
        item.dataType in _FAST_PATH_PATTERNS
        and not item.metadata
        and not is_nullable_timestamp
    )


def _extract_number_text(value: Column) -> Column:
    return F.regexp_extract(value.try_cast("string"), rf"\A{NUMBER_PATTERN}\z", 0)


def _finite_number(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)


def _null_if_any_null(elements: Column) -> Column:
    return F.when(F.forall(elements, F.isnotnull), elements)


def _get_known_keys(record_format: StructType) -> list[str]:
    aliases = [
        item.metadata["alias"] for item in record_format if "alias" in item.metadata
    ]
    return [*record_format.names, *aliases]


def _extract_members(value: Column, record_format: StructType) -> Column:
    """Extract a variant object's declared members. Missing keys are SQL NULL; JSON nulls are not."""
    keys = _get_known_keys(record_format)
    return value.try_cast(StructType([StructField(key, VariantType()) for key in keys]))


def _get_member(members: Column, item: StructField) -> Column:
    if "alias" in item.metadata:
        return F.coalesce(members[item.name], members[item.metadata["alias"]])
    return members[item.name]


def _read_field(value: Column, item: StructField) -> Column:
    parsed = read_value(value, item.dataType)
    if "bounds" in item.metadata:
        return let(
            parsed,
            lambda number: F.when(number.between(*item.metadata["bounds"]), number),
        )
    return parsed


def _is_allowed_null(value: Column, item: StructField) -> Column:
    if item.metadata.get("optional"):
        return value.isNull() | F.is_variant_null(value)
    return F.is_variant_null(value) if item.nullable else F.lit(False)


def _read_record(members: Column, record_format: StructType) -> Column:
    field_values = [(item, _get_member(members, item)) for item in record_format]

    def null_if_invalid(record: Column) -> Column:
        checks = (
            record[item.name].isNotNull() | _is_allowed_null(value, item)
            for item, value in field_values
        )
        return F.when(reduce(operator.and_, checks, members.isNotNull()), record)

    parsed = F.struct(
        *(_read_field(value, item).alias(item.name) for item, value in field_values)
    )
    return let(parsed, null_if_invalid)
