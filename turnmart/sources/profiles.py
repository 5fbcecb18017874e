"""Profile tables with an inferred schema: stored type and non-null row count per logged field."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    get,
    inline,
    lit,
    map_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from turnmart.functions.json_values import (
    LOGGED_AS,
    OTHER_MEMBERS,
    instant,
    logged_name,
)
from turnmart.operators.joins import union_by_name
from turnmart.sources.evolution import quoted


class _FieldValues(NamedTuple):
    """A field path, its stored type, and an array of each row's non-null values at that path."""

    path: str
    kind: DataType
    values: Column


def column_profile(df: DataFrame) -> DataFrame:
    """Return the stored type and non-null row count of each populated top-level field."""
    profile_df = field_profile(df, {"filled_rows": lit(True)}, nested=False)
    return profile_df.withColumnRenamed("field_path", "column_name")


def field_profile(
    df: DataFrame, filters: Mapping[str, Column], nested: bool = True
) -> DataFrame:
    """Return the ``column_type`` and non-null row counts of each populated ``field_path``.

    ``filters`` maps each count column to a condition selecting the rows it covers. A field stored
    in an overflow map has its type inferred from its values, and its nested paths are not profiled.
    """
    inferred_fields = [
        f for f in df.schema if {LOGGED_AS, OTHER_MEMBERS} & f.metadata.keys()
    ]
    fields = [
        _FieldValues(
            logged_name(f) or "", f.dataType, array_compact(array(quoted(f.name)))
        )
        for f in inferred_fields
    ]
    if nested:
        fields = [
            nested_field
            for field in fields
            for nested_field in _iter_nested_fields(field)
        ]
    agg_exprs = [
        struct(
            lit(path).alias("field_path"),
            lit(data_type.simpleString().partition("<")[0]).alias("column_type"),
            *(
                count_if(condition & (size(values) > 0)).alias(name)
                for name, condition in filters.items()
            ),
        )
        for path, data_type, values in fields
        if not isinstance(data_type, MapType)
    ]
    profile_df = df.agg(array(*agg_exprs).alias("columns")).select(inline("columns"))
    map_profiles = (
        _profile_map_members(df, f, filters)
        for f in fields
        if isinstance(f.kind, MapType)
    )
    return union_by_name([profile_df, *map_profiles]).filter(sum(map(col, filters)) > 0)


def _iter_nested_fields(parent: _FieldValues) -> Iterator[_FieldValues]:
    yield parent
    path, data_type, values = parent
    if isinstance(data_type, ArrayType):
        elements = array_compact(flatten(values))
        yield from _iter_nested_fields(
            _FieldValues(f"{path}[]", data_type.elementType, elements)
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            child_values = array_compact(values.getField(field.name))
            yield from _iter_nested_fields(
                _FieldValues(
                    f"{path}.{logged_name(field) or ''}", field.dataType, child_values
                )
            )


def _profile_map_members(
    df: DataFrame, map_field: _FieldValues, filters: Mapping[str, Column]
) -> DataFrame:
    """Profile the fields stored as JSON strings in an overflow map."""
    text = col("value")
    observed_types = collect_set("kind")
    value_type = (
        when(text.startswith("{"), "struct")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(instant(btrim(text, lit('"'))).isNotNull(), "timestamp")
        .when(text.startswith('"'), "string")
        .when(text.try_cast("long").isNotNull(), "bigint")
        .otherwise("double")
    )
    numeric_type = when(
        sort_array(observed_types) == lit(["bigint", "double"]), "double"
    )
    common_type = when(size(observed_types) == 1, observed_types[0]).otherwise(
        numeric_type.otherwise("string")
    )
    entries = flatten(transform(map_field.values, lambda map_col: map_entries(map_col)))
    is_first = ~get("entries", col("index") - 1)["key"].eqNullSafe(col("key"))
    count_exprs = (count_if(is_first & col(name)).alias(name) for name in filters)
    return (
        df.select(
            sort_array(entries).alias("entries"),
            *(filters[n].alias(n) for n in filters),
        )
        .select("*", posexplode("entries").alias("index", "entry"))
        .select("*", "entry.*")
        .withColumn("kind", value_type)
        .groupBy(concat(lit(map_field.path), "key").alias("field_path"))
        .agg(common_type.alias("column_type"), *count_exprs)
    )
