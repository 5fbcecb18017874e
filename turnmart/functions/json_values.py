"""Strict parsing of JSON text against a declared schema.

Spark's JSON reader is fast but lenient: it coerces any value to a string, accepts a number or a
local time as a timestamp, and ignores content after the first value on a line. Variants preserve
the source types but are several times more expensive. Every line is therefore parsed with the
reader first, and only potentially invalid lines are reparsed as variants.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    map_filter,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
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

_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
ISO_ZONE = r"(?:Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)"
ISO_TIMESTAMP_PATTERN = rf"{_MINUTE}(?::\d\d(?:[.,]\d+)?)?{ISO_ZONE}"
# Formats that Spark parses natively: seconds are required and the decimal separator is a period.
_PLAIN_TIMESTAMP_PATTERN = rf"{_MINUTE}:\d\d(?:\.\d+)?{ISO_ZONE}"

# Field metadata keys. LOGGED_AS holds the field's source name in the logs. OTHER_MEMBERS marks the
# catch-all map that stores an object's undeclared members as JSON strings.
LOGGED_AS = "logged_as"
OTHER_MEMBERS = "other_members"

_STRICT_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap ``text`` in a JSON array whose second element holds a checksum of the text.

    The checksum is parsed as the second element only if the text is exactly one complete value.
    """
    checksum = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(',{"_seal":'), checksum, lit("}]"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def logged_name(field: StructField) -> str | None:
    """Return the field's source JSON key, or None for the catch-all map."""
    return (
        None
        if OTHER_MEMBERS in field.metadata
        else field.metadata.get(LOGGED_AS, field.name)
    )


def instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone; return null for any other text."""
    with_seconds = regexp_replace(text, rf"\A{_MINUTE}(?!:)", "$0:00")
    normalized = replace(with_seconds, lit(","), lit("."))
    return when(
        text.rlike(rf"\A{ISO_TIMESTAMP_PATTERN}\z"), normalized.try_cast("timestamp")
    )


def from_variant(value: Column, data_type: DataType) -> Column:
    """Convert a variant to ``data_type``, which is assumed to be compatible with it."""
    if isinstance(data_type, TimestampType):
        return instant(value.try_cast("string"))
    if isinstance(data_type, ArrayType):
        items = value.try_cast("array<variant>")
        return transform(items, lambda item: from_variant(item, data_type.elementType))
    if not isinstance(data_type, StructType):
        return value.try_cast(data_type)

    named_fields = [field for field in data_type if logged_name(field) is not None]
    deferred_types = (TimestampType, ArrayType, StructType)
    deferred_names = {
        field.name
        for field in named_fields
        if isinstance(field.dataType, deferred_types)
    }
    cast_types = [
        VariantType() if field.name in deferred_names else field.dataType
        for field in named_fields
    ]
    source_schema = StructType(
        list(map(StructField, map(logged_name, named_fields), cast_types))
    )
    target_schema = StructType(
        list(map(StructField, (field.name for field in named_fields), cast_types))
    )

    def convert_field(record: Column, field: StructField) -> Column:
        if logged_name(field) is None:
            undeclared_members = map_filter(
                value.try_cast("map<string, variant>"),
                lambda name, item: ~name.isin(source_schema.names)
                & ~is_variant_null(item),
            )
            return transform_values(undeclared_members, lambda _, item: to_json(item))
        field_value = record.getField(field.name)
        return (
            from_variant(field_value, field.dataType)
            if field.name in deferred_names
            else field_value
        )

    def build_struct(record: Column) -> Column:
        fields = (convert_field(record, field).alias(field.name) for field in data_type)
        return when(record.isNotNull(), struct(*fields))

    return _evaluate_once(
        value.try_cast(source_schema).cast(target_schema), build_struct
    )


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct of ``record`` and rejection ``reason`` (null if valid)."""
    element_schema = StructType([*schema, StructField("_seal", LongType())])
    envelope_schema = (
        StructType().add("pair", ArrayType(element_schema)).add("corrupt", StringType())
    )
    envelope = from_json(
        concat(lit('{"pair":'), _wrap_with_checksum(text), lit("}")),
        envelope_schema,
        _STRICT_READER_OPTIONS,
    )

    def accept_or_reparse(parsed: Column) -> Column:
        record = get(parsed["pair"], 0)
        can_use_fast_path = (
            parsed["corrupt"].isNull()
            & record.isNotNull()
            & (get(parsed["pair"], 1)["_seal"] == xxhash64(text))
            & ~_may_be_coerced(text, schema)
        )
        valid_result = struct(
            record.dropFields("_seal").alias("record"), lit(None).alias("reason")
        )
        return when(can_use_fast_path, valid_result).otherwise(
            _parse_strictly(text, schema)
        )

    return _evaluate_once(envelope, accept_or_reparse)


def _may_be_coerced(text: Column, schema: StructType) -> Column:
    """Flag every text in which the reader could have coerced a value, with some false positives."""
    prefix_by_type = {"string": 'n|"', "timestamp": f'n|"{_PLAIN_TIMESTAMP_PATTERN}"'}
    names_by_prefix = defaultdict(list)
    for name, data_type in _iter_leaf_fields(schema):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            return lit(True)
        # The regex cannot validate the elements of a scalar array, so only null is safe there.
        allowed_prefix = (
            "n"
            if isinstance(data_type, ArrayType)
            else prefix_by_type.get(data_type.simpleString())
        )
        if allowed_prefix:
            names_by_prefix[allowed_prefix].append(name)
    mismatch_pattern = "|".join(
        rf'(?:{"|".join(names_by_prefix[prefix])})"\s*+:\s*+(?!{prefix})'
        for prefix in names_by_prefix
    )
    may_have_escaped_key = text.contains(r"\u00") & text.rlike(r"\\u00[3-7]")
    return text.rlike(f'"(?:{mismatch_pattern})') | may_have_escaped_key


def _iter_leaf_fields(
    data_type: DataType, name: str = ""
) -> Iterator[tuple[str, DataType]]:
    inner_type = data_type
    while isinstance(inner_type, ArrayType):
        inner_type = inner_type.elementType
    if isinstance(inner_type, StructType):
        for field in inner_type:
            yield from _iter_leaf_fields(field.dataType, field.name)
    else:
        yield name, data_type


def parse_single_value(text: Column) -> Column:
    """Parse ``text`` as a variant; return null unless it is exactly one JSON value."""

    def verify_and_unwrap(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]._seal", "long") == xxhash64(text)
        return when(checksum_matches, try_variant_get(pair, "$[0]", "variant"))

    return _evaluate_once(try_parse_json(_wrap_with_checksum(text)), verify_and_unwrap)


def _parse_strictly(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a variant and validate it against ``schema``.

    The rejection reason is 'not_json', 'not_object' or 'wrong_type', whichever applies first.
    """

    def validate(value: Column) -> Column:
        reason = (
            when(value.isNull(), "not_json")
            .when(value.try_cast(StructType()).isNull(), "not_object")
            .when(~_matches_type(value, schema), "wrong_type")
        )
        return struct(
            from_variant(value, schema).alias("record"), reason.alias("reason")
        )

    return _evaluate_once(parse_single_value(text), validate)


def _is_null_or_matches_type(value: Column, expected_type: DataType) -> Column:
    return value.isNull() | is_variant_null(value) | _matches_type(value, expected_type)


def _matches_type(value: Column, expected_type: DataType) -> Column:
    """Check recursively whether a variant matches ``expected_type``, allowing nested nulls.

    A double accepts any number, and a variant accepts any value. Undeclared fields are ignored.
    """
    match expected_type:
        case StructType():
            variant_schema = StructType(
                [StructField(f.name, VariantType()) for f in expected_type]
            )
            return _evaluate_once(
                value.try_cast(variant_schema),
                lambda record: reduce(
                    and_,
                    (
                        _is_null_or_matches_type(record[field.name], field.dataType)
                        for field in expected_type
                    ),
                    record.isNotNull(),
                ),
            )
        case ArrayType():
            items = value.try_cast("array<variant>")
            all_match = forall(
                items,
                lambda item: _is_null_or_matches_type(item, expected_type.elementType),
            )
            return all_match.eqNullSafe(True)
        case TimestampType():
            return from_variant(value, expected_type).isNotNull()
        case DoubleType():
            return schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
        case StringType() | LongType() | BooleanType():
            return schema_of_variant(value) == expected_type.simpleString().upper()
        case VariantType():
            return lit(True)
    raise TypeError(f"JSON has no values of type {expected_type.simpleString()}")
