"""Schema evolution: adding fields, widening types, and casting rows to the merged schema."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from turnmart.functions.json_values import logged_name

# Metadata key for how many nesting levels of an inferred field have had a value: 1 for the field,
# 2 for its array elements, and so on. Deeper types are placeholders that any type can replace.
FILLED_LEVELS = "filled_levels"

_UNLIMITED_DEPTH = 1 << 20
_INTEGER_TYPES = {"int", "bigint"}
_NUMERIC_TYPES = {*_INTEGER_TYPES, "float", "double"}
_LOG_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def merge_schemas(
    stored_schema: StructType,
    incoming_schema: StructType,
    reserved_names: Iterable[str] = (),
) -> StructType:
    """Widen the stored fields to fit the incoming types, and append any new fields.

    Mixed integers and floats widen to double, and any other mix widens to string. Spark names are
    case-insensitive, so colliding names and ``reserved_names`` get trailing underscores.
    """
    fields = {logged_name(field): field for field in stored_schema}
    column_names = {json_key: field.name for json_key, field in fields.items()}
    used_names = {
        "",
        *reserved_names,
        *(name.lower() for name in column_names.values()),
    }
    # Assign lowercase names first, so that declared fields keep their names.
    for field in sorted(incoming_schema, key=lambda field: not field.name.islower()):
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(column_names.setdefault(logged_name(field), name).lower())
    for field in incoming_schema:
        placeholder = StructField("", NullType(), metadata={FILLED_LEVELS: 0})
        stored_field = fields.get(json_key := logged_name(field), placeholder)
        levels = [
            f.metadata.get(FILLED_LEVELS, _UNLIMITED_DEPTH)
            for f in (stored_field, field)
        ]
        metadata = {
            **field.metadata,
            **stored_field.metadata,
            FILLED_LEVELS: max(levels),
        }
        if max(levels) == _UNLIMITED_DEPTH:
            del metadata[FILLED_LEVELS]
        merged_type = _merge_types(stored_field.dataType, field.dataType, *levels)
        fields[json_key] = StructField(
            column_names[json_key], merged_type, metadata=metadata
        )
    return StructType(list(fields.values()))


def _merge_types(stored: DataType, incoming: DataType, *levels: int) -> DataType:
    if levels[0] <= 0 and (levels[1] > 0 or stored == NullType()):
        empty_types = {StructType: StructType(), ArrayType: ArrayType(NullType())}
        stored = (
            stored
            if type(stored) is type(incoming)
            else empty_types.get(type(incoming), incoming)
        )
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        return merge_schemas(stored, incoming)
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        element_levels = (level - 1 for level in levels)
        return ArrayType(
            _merge_types(stored.elementType, incoming.elementType, *element_levels)
        )
    type_names = {stored.simpleString(), incoming.simpleString()}
    if len(type_names) == 1 or levels[1] <= 0:
        return stored
    if type_names <= _NUMERIC_TYPES:
        return LongType() if type_names <= _INTEGER_TYPES else DoubleType()
    return StringType()


def find_incompatible_paths(stored: DataType, merged: DataType, path: str) -> list[str]:
    """Return the field paths at which files written as ``stored`` cannot be read as ``merged``."""
    if type(stored) is not type(merged):
        return [path]
    if isinstance(stored, StructType):
        pairs = ((field, merged[field.name].dataType) for field in stored)
        return [
            p
            for f, data_type in pairs
            for p in find_incompatible_paths(f.dataType, data_type, f"{path}.{f.name}")
        ]
    if isinstance(stored, ArrayType):
        return find_incompatible_paths(
            stored.elementType, merged.elementType, f"{path}[]"
        )
    return []


def cast_to_schema(df: DataFrame, merged_schema: StructType) -> DataFrame:
    """Cast ``df`` to a schema that its own was merged into, filling missing fields with null."""
    return df.select(*_fields(lambda name: col(quoted(name)), df.schema, merged_schema))


def _fields(
    get_column: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
) -> list[Column]:
    source_fields = {logged_name(field): field for field in source_schema}
    columns = []
    for field in target_schema:
        source = source_fields.get(logged_name(field))
        value = (
            _cast_value(get_column(source.name), source.dataType, field.dataType)
            if source
            else None
        )
        columns.append(
            lit(value).cast(field.dataType).alias(field.name, metadata=field.metadata)
        )
    return columns


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(target_type, StructType | ArrayType) and type(
        source_type
    ) is not type(target_type):
        return lit(None)
    if isinstance(target_type, StructType):
        return when(
            value.isNotNull(),
            struct(*_fields(value.getField, source_type, target_type)),
        )
    if isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: _cast_value(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StructType | ArrayType):
        return to_json(value, _LOG_JSON_OPTIONS)
    if isinstance(source_type, TimestampType):
        json_array = to_json(when(value.isNotNull(), array(value)), _LOG_JSON_OPTIONS)
        return btrim(json_array, lit('["]'))
    return value
