"""Schema inference for raw JSON, based on a full scan of the input lines."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    substr,
    try_parse_json,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from turnmart.functions.json_values import (
    LOGGED_AS,
    OTHER_MEMBERS,
    from_variant,
    logged_name,
)
from turnmart.runtime import materialize
from turnmart.schema import LOGGED_TURN_SCHEMA
from turnmart.sources.evolution import FILLED_LEVELS, merge_schemas
from turnmart.sources.shapes import count_fields

# These limits only determine whether a value gets its own field or goes into an overflow map.
MAX_MEMBERS = 500
MAX_FIELDS = 5_000

_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "long": LongType(),
}
_STRING_MAP_TYPE = MapType(StringType(), StringType())
_OTHER_MEMBERS_FIELD = StructField(
    OTHER_MEMBERS, _STRING_MAP_TYPE, metadata={OTHER_MEMBERS: True}
)


def profile_field_types(
    lines_df: DataFrame, declared_schema: StructType = LOGGED_TURN_SCHEMA
) -> DataFrame:
    """Count lines by field path and value type, and flag the declared fields.

    All JSON object lines are counted, including those with type mismatches, so two rows for one
    ``field_path`` indicate a type conflict. Paths look like ``retrieved_docs[].metadata.id``.
    """
    return count_fields(lines_df, spell=str, oversized="long").select(
        substr("path", lit(2)).alias("field_path"),
        "value_type",
        "line_count",
        col("path").isin(list(_iter_field_paths(declared_schema))).alias("declared"),
    )


def _iter_field_paths(
    data_type: DataType, encode_name: Callable[[str], str] = str, path: str = ""
) -> Iterator[str]:
    yield path
    if isinstance(data_type, StructType):
        for field in data_type:
            if (name := logged_name(field)) is not None:
                yield from _iter_field_paths(
                    field.dataType, encode_name, f"{path}.{encode_name(name)}"
                )
    elif isinstance(data_type, ArrayType):
        yield from _iter_field_paths(data_type.elementType, encode_name, f"{path}[]")


def detect_schema(
    lines_df: DataFrame,
    declared_schema: StructType = LOGGED_TURN_SCHEMA,
    stored_schema: StructType = StructType(),
    max_fields: int = MAX_FIELDS,
) -> StructType:
    """Infer the narrowest nested schema that fits every line that is a JSON object.

    Mixed integers and floats widen to double, and any other mix widens to string. Fields that are
    always null are omitted unless they are in ``declared_schema``, which the models depend on.

    To keep the schema bounded, some fields go into their parent object's overflow map: those of an
    object with over ``MAX_MEMBERS`` keys, which is effectively a map, and the least frequent ones
    beyond ``max_fields``. Fields in ``declared_schema`` or ``stored_schema`` never overflow.
    """
    known_paths = {
        *_iter_field_paths(declared_schema, _hex),
        *_iter_field_paths(stored_schema, _hex),
    }
    types_by_path, overflow_paths = _select_fields(lines_df, known_paths, max_fields)
    names_by_parent = defaultdict(list)
    for path in sorted(types_by_path):
        if path and not path.endswith("[]"):
            parent, _, name = path.rpartition(".")
            names_by_parent[parent].append(bytes.fromhex(name).decode())

    def count_filled_levels(path: str) -> int:
        return 1 + count_filled_levels(f"{path}[]") if path in types_by_path else 0

    def infer_type(path: str, expected_type: DataType) -> DataType:
        observed_types = types_by_path.get(path)
        if (
            observed_types == {"object"}
            or not observed_types
            and isinstance(expected_type, StructType)
        ):
            fields = {
                field.name: field.dataType
                for field in getattr(expected_type, "fields", ())
            }
            fields |= {
                name: StringType()
                for name in names_by_parent[path]
                if name not in fields
            }
            struct_type = StructType()
            for name, data_type in fields.items():
                child_path = f"{path}.{_hex(name)}"
                metadata = {
                    LOGGED_AS: name,
                    FILLED_LEVELS: count_filled_levels(child_path),
                }
                struct_type.add(
                    name, infer_type(child_path, data_type), metadata=metadata
                )
            # Empty structs also get the overflow map, because Parquet cannot store them.
            return (
                struct_type.add(_OTHER_MEMBERS_FIELD)
                if path in overflow_paths or not fields
                else struct_type
            )
        if (
            observed_types == {"array"}
            or not observed_types
            and isinstance(expected_type, ArrayType)
        ):
            element_type = getattr(expected_type, "elementType", StringType())
            return ArrayType(infer_type(f"{path}[]", element_type))
        return _common_type(observed_types) if observed_types else expected_type

    return infer_type("", declared_schema)


def _hex(name: str) -> str:
    """Hex-encode a field name so that it cannot be mistaken for a path."""
    return name.encode(errors="replace").hex()


def _select_fields(
    lines_df: DataFrame, known_paths: Set[str], max_fields: int
) -> tuple[dict[str, set[str]], set[str]]:
    """Return the value types of each selected path, and the paths that need an overflow map."""
    field_path = rtrim("path", lit("[]")).alias("member")
    parent_path = regexp_replace("member", r"\.\w*\z", "")
    fields_df = materialize(
        count_fields(
            lines_df, lambda name: name.encode(errors="replace").hex(), "double"
        )
        .groupBy(field_path)
        .agg(
            collect_list(array("path", "value_type")).alias("kinds"),
            F.sum("line_count").alias("lines"),
        )
        .withColumn("parent", parent_path)
    )
    wide_objects_df = (
        fields_df.groupBy("parent").count().filter(col("count") > MAX_MEMBERS)
    )
    is_known = col("member").isin(list(known_paths))
    depth = regexp_count("member", lit(r"\."))
    new_fields_df = fields_df.filter(~is_known).join(
        wide_objects_df, "parent", "left_anti"
    )
    max_new_fields = max(max_fields - len(known_paths), 0)
    top_fields_df = new_fields_df.orderBy(depth, desc("lines"), "member").limit(
        max_new_fields
    )
    selected_rows = fields_df.filter(is_known).unionByName(top_fields_df).collect()
    types_by_path = defaultdict(set, {"": {"object"}})
    for path, value_type in (pair for row in selected_rows for pair in row.kinds):
        types_by_path[path].add(value_type)
    object_paths = [
        path
        for path, observed_types in types_by_path.items()
        if "object" in observed_types
    ]
    field_counts = (
        fields_df.filter(col("parent").isin(object_paths))
        .groupBy("parent")
        .count()
        .collect()
    )
    return dict(types_by_path), set(
        Counter(dict(field_counts)) - Counter(row.parent for row in selected_rows)
    )


def _common_type(value_types: Set[str]) -> DataType:
    if "double" in value_types and value_types <= {"long", "double"}:
        return DoubleType()
    return (
        _SCALAR_TYPES.get(min(value_types), StringType())
        if len(value_types) == 1
        else StringType()
    )


def with_detected_schema(
    lines_df: DataFrame,
    declared_schema: StructType = LOGGED_TURN_SCHEMA,
    reserved_names: Sequence[str] = (),
    stored_schema: StructType = StructType(),
) -> DataFrame:
    """Parse valid lines into typed columns, merging the inferred schema into ``stored_schema``.

    See ``merge_schemas`` for how name collisions and ``reserved_names`` are handled.
    """
    schema = merge_schemas(
        stored_schema,
        detect_schema(lines_df, declared_schema, stored_schema),
        reserved_names,
    )
    variant_df = lines_df.select(try_parse_json("line_text").alias("value"))
    return variant_df.select(
        inline(array(from_variant(col("value"), schema).cast(schema)))
    )
