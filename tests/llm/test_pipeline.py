"""End-to-end tests for the corpus pipeline, including stage chaining and empty inputs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from askledger.llm import lattice, queries
from askledger.llm.__main__ import main
from askledger.llm.pieces import PieceModel
from askledger.llm.staging import stage
from tests.llm.samples import create_documents_df, generate_text
from tests.support import collect_tuples


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    item = generate_text(0, 20)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    # The email address is synthetic.
    texts = {
        1: generate_text(1, 80),
        2: "12345 !!!",
        3: None,
        4: generate_text(1, 80).capitalize(),
        5: f"{generate_text(5, 40)} {item}",
        6: f"{generate_text(6, 40)} ann@mail.example",
        None: generate_text(7, 30_000),
    }
    rows = [
        (i, text, None if i == 6 else "xx", text and len(text))
        for i, text in texts.items()
    ]
    docs_df = create_documents_df(
        spark, [*rows, rows[0]], ", lang string, n_chars long"
    )

    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, tmp_path))
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.where("n_chars != length(text)").isEmpty()
        )
        ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_tuples(docs_df, "doc_id"))
        )
    assert ids_by_stage == [[0, 1, 1, 4, 5, 6], [0, 1, 5, 6], [0, 1, 6], [0, 1, 6]]

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tmp_path)
    assert dict(collect_tuples(lattice.decode(encoded_df, PieceModel.load()))) == {
        1: texts[1],
        6: f"{generate_text(6, 40)} [EMAIL]",
        None: texts[None],
    }


def test_pipeline_retains_most_documents_without_duplicates(spark, small_tables):
    actual = collect_tuples(
        corpus_pipeline.run(spark, small_tables), "doc_id", "round_trip"
    )
    input_count = pq.read_metadata(small_tables / "documents.parquet").num_rows
    assert 0.8 * input_count < len(dict(actual)) == len(actual) < input_count and all(
        dict(actual).values()
    )


def test_empty_tables_produce_empty_results(spark, small_tables, tmp_path):
    for name in "documents", "embeddings", "labels", "benchmark":
        schema = pq.read_schema(small_tables / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = *queries.JOBS, corpus_pipeline.run
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(
            pool.map(lambda query: query(spark.newSession(), tmp_path).collect(), jobs)
        )


@pytest.mark.parametrize("query", [queries.personal_data_spans, queries.secret_spans])
def test_scan_plans_have_no_python_udfs_or_cross_joins(spark, small_tables, query):
    list_executions = spark._jsparkSession.sharedState().statusStore().executionsList
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    spark.range(1).collect()
    drain_listener_bus()
    baseline_id = list_executions().last().executionId()
    query(spark, small_tables).collect()
    drain_listener_bus()
    executions = list_executions().takeRight(
        list_executions().last().executionId() - baseline_id
    )
    plans = [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]
    assert len(plans) > 2 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_cli_saves_result(spark, small_tables, tmp_path):
    main(["secret_spans", "--input", str(small_tables), "--save", f"{tmp_path}/found"])
    input_count = pq.read_metadata(small_tables / "documents.parquet").num_rows
    assert pq.read_table(tmp_path / "found").num_rows == input_count
