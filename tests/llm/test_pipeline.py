"""End-to-end pipeline tests. Injected low-quality, toxic, duplicate and leaked rows are synthetic."""

import re

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, query_sample_rows
from turnmart import runtime
from turnmart.llm import __main__ as command_line
from turnmart.llm import queries

CLEAN_DOCUMENTS_SQL = """
    SELECT min(doc_id), text FROM documents d JOIN labels USING (doc_id)
    WHERE quality = 1 AND toxic = 0 AND n_chars > 3000
        AND NOT EXISTS (FROM benchmark b WHERE contains(d.text, b.text))
    GROUP BY text ORDER BY 1 LIMIT 8
"""


def test_each_stage_removes_only_its_injected_document(spark, sample):
    *clean_rows, (_, first_text), (_, second_text), (_, third_text) = query_sample_rows(
        sample, CLEAN_DOCUMENTS_SQL
    )
    ((benchmark_text,),) = query_sample_rows(sample, "SELECT min(text) FROM benchmark")
    injected_by_stage = {
        "quality": (-1, first_text.replace(" ", "$$$ ")),
        "toxicity": (-2, f"{second_text} You are a worthless idiot. I will hurt you."),
        "near_dedup": (10**6, clean_rows[0][1].replace(" ", "  ")),
        "decontamination": (-3, f"{third_text} {benchmark_text}"),
    }
    docs_df = documents(spark, [*clean_rows, *injected_by_stage.values()])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = runtime.materialize(stage(spark, docs_df, sample))
        del injected_by_stage[name]
        assert_rows_equal(
            docs_df, documents(spark, [*clean_rows, *injected_by_stage.values()])
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample)
    assert {row.doc_id for row in packed_df.collect()} == dict(clean_rows).keys()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, sample, name, stage, rows
):
    docs_df = documents(spark, rows)
    result_df = runtime.materialize(stage(spark, docs_df, sample))
    if name == "packing":
        assert_rows_equal(
            result_df.where("piece = 0").select("doc_id"), docs_df.select("doc_id")
        )
    else:
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )


def test_pipeline_keeps_most_good_documents_and_drops_most_bad_ones(spark, sample):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, sample).collect()}
    labels = query_sample_rows(
        sample, "SELECT doc_id, quality = 1 AND toxic = 0 FROM labels"
    )
    good_ids, bad_ids = (
        {doc_id for doc_id, is_good in labels if is_good == label}
        for label in (True, False)
    )
    assert len(packed_ids & good_ids) > 0.8 * len(good_ids) and len(
        packed_ids & bad_ids
    ) < 0.05 * len(bad_ids)


@pytest.mark.parametrize(
    "name", ["document_shards", "benchmark_leaks", "license_mentions", "document_trees"]
)
def test_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample, monkeypatch, capsys, name
):
    def explain_and_write(session, df, path, write=runtime.written):
        df.explain()
        return write(session, df, path)

    monkeypatch.setattr(runtime, "written", explain_and_write)
    getattr(queries, name)(spark, sample).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("job", ["document_shards", "document_trees"])
def test_cli_writes_one_row_per_document(spark, sample, monkeypatch, tmp_path, job):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([job, "--data", sample, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out")).select("doc_id")
    assert_rows_equal(
        output_df, query_sample_rows(sample, "SELECT doc_id FROM documents")
    )
