"""Tests for JSONL validation and schema detection. The malformed lines are synthetic."""

import gzip
import json
from collections import Counter
from itertools import chain, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from tests import plain_json
from tests.compare import assert_rows_equal
from tests.rows import as_line, january_timestamp, read_rows, create_staging_df, turn
from turnmart.models.catalog import ALL_MODELS, get_facts
from turnmart.plans import queries
from turnmart.plans.staging import QUARANTINE, STAGING, load_lines
from turnmart.schema import (
    DOCUMENT_SCHEMA,
    EVALUATION_SCHEMA,
    LOGGED_TURN_SCHEMA,
    METADATA_SCHEMA,
)
from turnmart.sources.datasets import log_lines
from turnmart.sources.detection import detect_schema, profile_field_types
from turnmart.sources.jsonl import validate_lines, read_lines
from turnmart.sources.profiles import column_profile, field_profile
from turnmart.sources.shapes import count_line_shapes

LINES_BY_EXPECTED_STATUS = {
    "good": [
        "{}",
        ' {"query" :\t"a \\" \\u00e9 \\ud83d\\ude00" } ',
        '{"total_latency_ms": 3, "graph_latency_ms": -1.5e3, "turn_index": -9223372036854775808}',
        '{"timestamp_start": "2025-01-12T23:30:00.123456789-05:00"}',
        '{"timestamp_start": "2025-01-12T23:30:00\\u002b0530"}',
        '{"timestamp_start": "2025-03-01T10:00Z", "timestamp_end": "2025-03-01T10:00:00,5Z"}',
        '{"evaluations": [{"timestamp": "2025-03-01T10:00-03:30", "is_safe": true}, null]}',
        '{"retrieved_docs": [null, {"metadata": null}], "evaluations": []}',
        '{"other": {"id": 7, "timestamp": 0}, "Query": 1, "query": "kept"}',
        '{"query": "first", "query": "last"}',
        '{"turn_index": "first", "turn_index": 2, "query": "kept"}',
        '{"_seal": "its own", "corrupt": 1, "pair": 2, "query": "kept"}',
    ],
    "not_json": [
        "\t",
        "plain text",
        '{"query": "cut',
        "{} trailing",
        "{}{}",
        "{},{}",
        "{}]}",
        '{},{"_seal":1}]}',
        "{'query': 'single'}",
        '{"query": "a",}',
        '{"other": NaN}',
        '{"other": 01}',
        '{"other": "raw\ttab"}',
    ],
    "not_object": ["null", "404", '"text"', "true", "[]", "[{}]"],
    "wrong_type": [
        '{"query": 1}',
        '{"query": false}',
        '{"query": {"text": "a"}}',
        '{"qu\\u0065ry": 1}',
        '{"turn_index": 1.0}',
        '{"turn_index": "1"}',
        '{"turn_index": ""}',
        '{"turn_index": 9223372036854775808}',
        '{"total_latency_ms": "NaN"}',
        '{"total_latency_ms": true}',
        '{"timestamp_start": 1736000000}',
        '{"timestamp_start": "2025-01-12"}',
        '{"timestamp_start": "2025-01-12T10:00:00"}',
        '{"timestamp_start": "2025-02-30T10:00:00Z"}',
        '{"retrieved_docs": {}}',
        '{"retrieved_docs": [1]}',
        '{"retrieved_docs": [{"metadata": []}]}',
        '{"retrieved_docs": [{"metadata": {"id": 7}}]}',
        '{"evaluations": [{}, {"is_safe": "true"}]}',
        '{"evaluations": [{"is_safe": 1}]}',
    ],
}


def create_lines_df(spark, *texts):
    return spark.createDataFrame(pa.table({"line_text": pa.array(texts, pa.string())}))


def assert_matches_reference_parser(spark, texts):
    validated = (
        validate_lines(create_lines_df(spark, *texts), keep_good_text=True)
        .toArrow()
        .to_pylist()
    )
    assert len(validated) == sum(
        plain_json.classify_line(text) != "blank" for text in texts
    )
    for line in validated:
        text = line["line_text"]
        assert (line["reason"] or "good") == plain_json.classify_line(text), text
        assert line["reason"] or line["record"] == plain_json.convert_to_type(
            json.loads(text)
        ), text


@pytest.mark.parametrize("expected", LINES_BY_EXPECTED_STATUS)
def test_validation_assigns_expected_status(spark, expected):
    assert {
        plain_json.classify_line(text) for text in LINES_BY_EXPECTED_STATUS[expected]
    } == {expected}
    assert_matches_reference_parser(
        spark, [*LINES_BY_EXPECTED_STATUS[expected], "", "   "]
    )


_FIELD_NAMES = st.sampled_from(
    [
        *LOGGED_TURN_SCHEMA.names,
        *DOCUMENT_SCHEMA.names,
        *METADATA_SCHEMA.names[:2],
        *EVALUATION_SCHEMA.names[:5],
        "other",
    ]
)
_JSON_SCALARS = st.sampled_from(
    [None, True, 0, -7, 2**70, 0.1, 1e30, "", "é\n", "2025-01-01T00:00:00Z"]
)
_JSON_VALUES = st.recursive(
    _JSON_SCALARS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_FIELD_NAMES, children, max_size=2),
    max_leaves=4,
)
_JSON_LINES = st.builds(
    lambda value, end, suffix: json.dumps(value)[:end] + suffix,
    st.dictionaries(_FIELD_NAMES, _JSON_VALUES, max_size=2),
    st.sampled_from([None] * 6 + [-1, 5]),
    st.sampled_from([""] * 6 + [" ", "}", ",1"]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_JSON_LINES, min_size=40, max_size=60))
def test_validation_matches_reference_parser_on_generated_lines(spark, texts):
    assert_matches_reference_parser(spark, texts)


def test_validation_enforces_custom_schema(spark):
    schema = StructType().add("tags", ArrayType(StringType())).add("any", VariantType())
    lines_df = create_lines_df(
        spark, '{"tags": ["a"], "any": {"b": 1}}', '{"tags": ["a", 1]}'
    )
    assert_rows_equal(
        validate_lines(lines_df, schema).select("reason"), [(None,), ("wrong_type",)]
    )


def test_load_stages_valid_lines_and_quarantines_invalid_lines_unchanged(
    spark, warehouse, data_dir
):
    lines = read_rows(data_dir, "log_lines")
    load_lines(warehouse, log_lines(spark, data_dir))

    actual = warehouse.read(STAGING).drop("loaded_at").toArrow()
    expected = pa.Table.from_pylist(plain_json.parse_valid_turns(lines), actual.schema)
    assert_rows_equal(actual, expected)
    classified = [
        (line["line_text"], plain_json.classify_line(line["line_text"]))
        for line in lines
    ]
    rejected = [row for row in classified if row[1] not in ("good", "blank")]
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("line_text", "reason"), rejected
    )


def test_quarantine_records_invalid_lines_with_source_file(spark, data_dir):
    file_names = {
        file["file_id"]: file["file_name"] for file in read_rows(data_dir, "log_files")
    }
    expected = [
        (
            line["file_id"],
            line["line_no"],
            file_names.get(line["file_id"]),
            reason,
            line["line_text"],
        )
        for line in read_rows(data_dir, "log_lines")
        if (reason := plain_json.classify_line(line["line_text"]))
        not in ("good", "blank")
    ]
    assert_rows_equal(queries.quarantine_bad_lines(spark, data_dir), expected)


def test_read_lines_handles_gzip_and_special_characters_in_file_names(spark, tmp_path):
    plain_path = tmp_path / "a+b [1] 100%.jsonl"
    gzip_path = tmp_path / "more.jsonl.gz"
    plain_path.write_text("one\r\ntwo")
    gzip_path.write_bytes(gzip.compress(b"three\n"))
    lines = read_lines(spark, [str(plain_path), str(gzip_path)]).collect()
    actual = [(line.source_file.rpartition("/")[2], line.line_text) for line in lines]
    assert_rows_equal(
        actual,
        [(plain_path.name, "one"), (plain_path.name, "two"), (gzip_path.name, "three")],
    )


def reference_field_counts(texts):
    object_lines = [
        text
        for text in texts
        if plain_json.classify_line(text) in ("good", "wrong_type")
    ]
    counts = Counter(
        field for text in object_lines for field in plain_json.fields(json.loads(text))
    )
    return [
        (path[1:], value_type, line_count)
        for (path, value_type), line_count in counts.items()
        if path
    ]


def test_type_profile_counts_lines_per_path_and_type(spark, data_dir):
    expected = reference_field_counts(
        [line["line_text"] for line in read_rows(data_dir, "log_lines")]
    )
    assert_rows_equal(
        queries.detect_jsonl_schema(spark, data_dir).drop("declared"), expected
    )


def test_shape_normalization_preserves_all_array_element_types(spark):
    numbers = [1, 10**18, 2**70, 1.0, 0.001, 0.1234567890123456789, 1e30]
    timestamps = [
        f"{day}T00:00:00Z" for day in ("2025-01-31", "2024-02-29", "2025-04-31")
    ]
    other_values = [
        None,
        True,
        "",
        f'"{timestamps[0]}',
        [],
        [1],
        {},
        {"a": 1},
        {"A": 1},
        {timestamps[0]: 1},
    ]
    pairs = enumerate(
        product([*numbers, *timestamps, *other_values, {"\0": True}], repeat=2)
    )
    texts = [
        *(json.dumps({f"pair{n}": pair}) for n, pair in pairs),
        *chain(*LINES_BY_EXPECTED_STATUS.values()),
    ]
    assert_rows_equal(
        profile_field_types(create_lines_df(spark, *texts)).drop("declared"),
        reference_field_counts(texts),
    )


def test_line_shape_ignores_values_and_key_order(spark):
    first = {"a": 1, "b": [0.5], "c": "2025-01-01T00:00:00Z", "d": "x"}
    second = {"d": "y", "c": "2025-03-31T10:00:00.5+01:00", "b": [10.25, 3.5], "a": -70}
    shapes_df = count_line_shapes(
        create_lines_df(spark, json.dumps(first), json.dumps(second))
    )
    assert_rows_equal(shapes_df.drop("shape"), [(None, 2)])


def test_type_profile_has_no_depth_limit_and_is_case_sensitive(spark):
    nested_line = '{"a":' * 40 + "1.0" + "}" * 40
    mixed_case_line = '{"Query": null, "query": 1, "evaluations": [{"is_safe": true}, {"IS_SAFE": false}]}'
    profile_df = profile_field_types(
        create_lines_df(
            spark, nested_line, mixed_case_line, '{"x.y": 1, "x": {"y": 2}}'
        )
    )
    assert_rows_equal(
        profile_df.filter("value_type NOT IN ('object', 'array')"),
        [
            (".".join("a" * 40), "double", 1, False),
            ("query", "long", 1, True),
            ("evaluations[].is_safe", "boolean", 1, True),
            ("evaluations[].IS_SAFE", "boolean", 1, False),
            ("x.y", "long", 1, False),
        ],
    )


def test_autodetect_infers_narrowest_types_for_undeclared_fields(spark, warehouse):
    first = {
        "whole": 1,
        "number": 1,
        "mixed": 1,
        "when": "2025-01-01T01:00:00+01:00",
        "none": None,
    }
    second = {
        "whole": 2,
        "number": 0.5,
        "mixed": {"a": 1},
        "huge": 2**70,
        "bare": {},
        "list": [],
    }
    name_collisions = {
        "query": "a",
        "Query": "b",
        "loaded_at": "c",
        "a.b": True,
        "deep": [{"x": [1]}],
    }
    rejected = {"query": 1, "whole": "not counted"}
    lines_df = create_lines_df(
        spark, *map(json.dumps, (first, second, name_collisions, rejected))
    )
    load_lines(warehouse, lines_df, autodetect=True)

    staging_df = warehouse.read(STAGING)
    assert_rows_equal(
        column_profile(staging_df),
        [
            ("whole", "bigint", 2),
            ("number", "double", 2),
            ("mixed", "string", 2),
            ("when", "timestamp", 1),
            ("huge", "double", 1),
            ("bare", "struct", 1),
            ("list", "array", 1),
            ("deep", "array", 1),
            ("a.b", "boolean", 1),
            *((name, "string", 1) for name in ("query", "Query", "loaded_at")),
        ],
    )
    assert_rows_equal(
        staging_df.select("mixed", "when", "query", "Query_", "deep"),
        [
            ("1", january_timestamp(1, "00:00"), None, None, None),
            ('{"a":1}', None, None, None, None),
            (None, None, "a", "b", [{"x": [1]}]),
        ],
    )


def test_fact_tables_build_from_sparse_detected_schema(spark, warehouse):
    sparse_line = '{"total_latency_ms": 5, "retrieved_docs": [], "evaluations": [{"tone": "dry"}]}'
    load_lines(warehouse, create_lines_df(spark, sparse_line), autodetect=True)
    for fact, expected_count in zip(get_facts(ALL_MODELS), (1, 0, 1), strict=True):
        fact_df = fact.build(warehouse.read(STAGING))
        assert fact_df.dtypes == fact.build(create_staging_df(spark)).dtypes
        assert fact_df.count() == expected_count


def test_autodetect_without_valid_lines_writes_empty_table(spark, warehouse):
    load_lines(warehouse, create_lines_df(spark, "not json"), autodetect=True)
    assert_rows_equal(column_profile(warehouse.read(STAGING)), [])


def test_schema_evolution_adds_top_level_and_nested_fields(spark, warehouse):
    load_lines(
        warehouse,
        create_lines_df(
            spark, as_line(turn("old", january_timestamp(1), evaluations=[{}]))
        ),
    )
    new_turn = turn(
        "new",
        january_timestamp(2),
        region="north",
        evaluations=[{"node_name": "router", "tone": "dry"}],
    )
    load_lines(warehouse, create_lines_df(spark, as_line(new_turn)), autodetect=True)
    columns = ("thread_id", "region", "evaluations.node_name", "evaluations.tone")
    assert_rows_equal(
        warehouse.read(STAGING).select(*columns),
        [("old", None, [None], [None]), ("new", "north", ["router"], ["dry"])],
    )


def test_schema_evolution_widens_conflicting_types(spark, warehouse):
    noon = "2025-01-01T12:00Z"
    first = {"size": 1, "when": noon, "box": {"a": [1]}, "deep": [{"x": 1}], "Tag": "a"}
    second = {
        "size": 1.5,
        "when": 3,
        "box": "none",
        "deep": [{"x": 0.5, "y": True}],
        "tag": 1,
    }
    third = {"size": 2, "when": noon, "box": [1], "Tag": False}
    for record in (first, second, third):
        load_lines(
            warehouse, create_lines_df(spark, json.dumps(record)), autodetect=True
        )
    assert_rows_equal(
        warehouse.read(STAGING).select(*first, "tag_"),
        [
            (
                1.0,
                "2025-01-01T12:00:00.000000Z",
                '{"a":[1]}',
                [{"x": 1.0, "y": None}],
                "a",
                None,
            ),
            (1.5, "3", "none", [{"x": 0.5, "y": True}], None, 1),
            (2.0, noon, "[1]", None, "false", None),
        ],
    )


def test_schema_evolution_infers_type_from_first_non_null_value(spark, warehouse):
    first = '{"tags": [], "total_latency_ms": 1, "sizes": [1]}'
    second = '{"tags": [{"a": 1}], "graph_latency_ms": 2, "sizes": [null]}'
    for line in (first, second):
        load_lines(warehouse, create_lines_df(spark, line), autodetect=True)
    bigint_paths = ("total_latency_ms", "graph_latency_ms", "sizes[]", "tags[].a")
    assert_rows_equal(
        field_profile(warehouse.read(STAGING), {"rows": lit(True)}),
        [("tags", "array", 2), ("sizes", "array", 2), ("tags[]", "struct", 1)]
        + [(path, "bigint", 1) for path in bigint_paths],
    )


def test_declared_schema_load_appends_to_autodetected_table(spark, warehouse):
    load_lines(
        warehouse,
        create_lines_df(spark, '{"total_latency_ms": 12, "a": 1}'),
        autodetect=True,
    )
    load_lines(warehouse, create_lines_df(spark, '{"total_latency_ms": 0.5, "a": 2}'))
    assert_rows_equal(
        warehouse.read(STAGING).select("total_latency_ms", "a"),
        [(12.0, 1), (0.5, None)],
    )


def test_wide_objects_load_without_data_loss(spark, warehouse):
    extra_fields = {f"key {n}": n for n in range(10_001)}
    evaluations = [{"is_safe": True, **extra_fields}]
    records = (
        {"query": "top", **extra_fields},
        {"query": "inner", "evaluations": evaluations},
    )
    load_lines(
        warehouse, create_lines_df(spark, *map(json.dumps, records)), autodetect=True
    )

    nested_row, top_level_row = warehouse.read(STAGING).orderBy("query").collect()
    expected_overflow = {name: str(value) for name, value in extra_fields.items()}
    assert (
        top_level_row.other_members
        == nested_row.evaluations[0].other_members
        == expected_overflow
    )
    assert nested_row.evaluations[0].is_safe
    declared_profile = [("query", "string", 2), ("evaluations", "array", 1)]
    overflow_profile = [(name, "bigint", 1) for name in extra_fields]
    assert_rows_equal(
        column_profile(warehouse.read(STAGING)), declared_profile + overflow_profile
    )


def test_rarest_fields_overflow_to_map_when_max_fields_is_exceeded(spark):
    lines_df = create_lines_df(
        spark, '{"a": 1, "b": 1, "c": 1}', '{"c": 1, "d": 1}', '{"d": 1}'
    )
    assert detect_schema(lines_df, StructType(), max_fields=3).names == [
        "c",
        "d",
        "other_members",
    ]
