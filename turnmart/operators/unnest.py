"""Unnesting of document and evaluation arrays with nested column pruning.

With a plain ``explode``, Spark reads the whole struct as soon as two of its fields are used.
Zipping single-field arrays prunes the other fields, especially the text fields, from the scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit

from turnmart.schema import CAPABILITY_FLAGS, DOCUMENT_COLUMNS


def unnest(
    rows: DataFrame,
    array_col: str,
    fields: Mapping[str, str],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Explode ``array_col``, selecting ``keep`` and then ``fields`` (output name to field path).

    Null and empty arrays produce no rows; a null element produces a row of null fields.
    """
    field_arrays = [
        col(f"{array_col}.{path}").alias(name) for name, path in fields.items()
    ]
    # Project separately: Spark can push a projection below a join, but not a generator.
    projected = rows.select(*keep, *field_arrays)
    return projected.select(
        *projected.columns[: len(keep)], inline(arrays_zip(*fields))
    )


def evaluations(
    rows: DataFrame, *fields: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per evaluation with its turn's ``keep`` columns and the given ``fields``.

    ``rows`` is staging or the evaluation fact. Flags missing from the fact are null (not assessed).
    """
    if "evaluations" in rows.columns:
        return unnest(rows, "evaluations", {field: field for field in fields}, keep)
    missing_flags = [flag for flag in CAPABILITY_FLAGS if flag not in rows.columns]
    with_all_flags = rows.withColumns(
        dict.fromkeys(missing_flags, lit(None).cast("boolean"))
    )
    return with_all_flags.select(*keep, *fields)


def documents(
    rows: DataFrame, keep: Sequence[Column | str] = (), **fields: str
) -> DataFrame:
    """Return one row per retrieved document with the ``keep`` columns and the given ``fields``.

    ``rows`` is staging or the document fact. Pass fields by path, e.g. ``doc_id="metadata.id"``.
    """
    if "retrieved_docs" in rows.columns:
        return unnest(rows, "retrieved_docs", fields, keep)
    fact_cols = (
        col(DOCUMENT_COLUMNS[path]).alias(name) for name, path in fields.items()
    )
    return rows.select(*keep, *fact_cols)
