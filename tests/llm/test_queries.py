"""Tests for the full-table queries and the corpus pipeline. All credentials and contact details are synthetic."""

import hashlib
import inspect
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table, crashing_on, get_physical_plan, values
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    replace_words,
    add_colliding_columns,
)
from tests.llm.test_bpe import WORD_BPE
from tests.llm.test_secret_scan import KEY_BLOCKS
from tests.llm.test_tokens import reference_encode
from tidebook.llm import queries
from tidebook.llm.length_buckets import END_OF_TEXT
from tidebook.plans.statements import build_statement
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]
SCHEMAS = {
    "documents": "doc_id bigint, text string, source string, lang string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
    "labels": "doc_id bigint, toxic int",
}


def write_corpus(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(tiny_data) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()
    )


@pytest.mark.parametrize(
    "query", [queries.quality_report, queries.contamination_report]
)
def test_query_matches_reference_sql(spark, small_data, query):
    assert_matches_sql(
        query(spark, small_data), build_statement(query.__name__), small_data
    )


@pytest.mark.parametrize(
    "query, kinds",
    [
        (queries.personal_data_report, brute_force.PII_PATTERNS),
        (queries.secret_report, brute_force.SECRET_PATTERNS),
    ],
)
def test_span_report_matches_brute_force(spark, tiny_data, texts, query, kinds):
    expected = [
        (doc_id, *brute_force.summarize_spans(text, kinds)) for doc_id, text in texts
    ]
    assert values(query(spark, tiny_data).drop("spans")) == expected


def test_stored_tokens_match_reference_tokeniser(spark, tiny_data, texts):
    token_arrays = [np.array(reference_encode(text), "<u4") for _, text in texts]
    offsets = np.cumsum([0, *map(len, token_arrays)])
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(texts, offsets, token_arrays)
    ]
    assert values(queries.stored_token_checksums(spark, tiny_data)) == expected


def test_stored_tokens_include_rows_with_null_and_duplicate_ids(spark, tmp_path):
    rows = (
        queries.stored_token_checksums(
            spark, write_corpus(tmp_path, documents=EDGE_CASE_ROWS)
        )
        .orderBy("start")
        .collect()
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    expected = (
        (doc_id, zlib.crc32(np.array(reference_encode(text), "<u4")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, row.ids_crc32) for row in rows) == sort_rows(expected)


def test_bpe_round_trip_matches_reference_tokeniser(spark, tiny_data, texts):
    def compute_digests(text: str) -> tuple:
        ids = WORD_BPE.encode(text, add_special_tokens=False).ids
        decoded = WORD_BPE.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            brute_force.sha256(decoded),
        )

    assert values(queries.bpe_round_trip(spark, tiny_data)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.license_report,
        queries.secret_report,
        queries.quality_report,
        queries.url_verdicts,
    ],
)
def test_native_query_avoids_python_udfs_and_cross_joins(
    spark, tiny_data, no_broadcast, query
):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin",
        get_physical_plan(query(spark, tiny_data)),
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    bodies = {doc_id: prose(doc_id, 80) for doc_id in range(6)}
    bodies |= {
        10: "too short",
        11: bodies[0],
        12: replace_words(bodies[1], [40], 0),
        13: f"{prose(13, 50)} {prose('item', 12)}",
        14: f'{prose(14, 50)} password = "made-up-for-the-test"',
        15: "; ".join(
            [
                prose(15, 50),
                *KEY_BLOCKS[:2],
                "nobody@example.com",
                "4111 1111 1111 1111",
                "+1 202 555 0100",
            ]
        ),
    }
    rows = [
        (doc_id, f"Home | Page {doc_id}\n{body}", "site")
        for doc_id, body in bodies.items()
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=rows, benchmark=[(1, prose("item", 30))]),
    )
    expected = {
        **{doc_id: bodies[doc_id] for doc_id in range(6)},
        14: f'{prose(14, 50)} password = "[SECRET]"',
    }
    expected[15] = prose(15, 50) + "; [SECRET]" * 5
    actual = {
        row.doc_id: np.frombuffer(row.token_ids, "<u2").tolist()
        for row in packed_df.collect()
    }
    assert actual == {
        doc_id: reference_encode(text, END_OF_TEXT) for doc_id, text in expected.items()
    }


def test_pipeline_resumes_after_last_completed_stage_and_rejects_different_input(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_filter_stage(doc_id: int):
        return f"without_{doc_id}", lambda _, docs, __: started_stages.append(
            doc_id
        ) or docs.where(f"doc_id <> {doc_id}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, range(3)))
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    data_dir = write_corpus(tmp_path, documents=[(n, "text") for n in range(5)])
    out_dir = str(tmp_path / "store")
    with crashing_on("without_1"):
        corpus_pipeline.run(spark, data_dir, out_dir)
    corpus_pipeline.main(["--data", data_dir, "--out", out_dir])
    assert started_stages == [0, 1, 1, 2] and values(
        Store(spark, out_dir).read("without_2"), "doc_id"
    ) == [3, 4]
    assert [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()] == [
        "4",
        "3",
        "2",
    ]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), out_dir)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    docs = add_colliding_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    data_dir = write_corpus(tmp_path, benchmark=[(1, prose("first", 10))])
    input_dtypes = docs.dtypes
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_as_parquet(stage(spark, docs, data_dir), name)
        assert (
            docs.dtypes == input_dtypes
            and docs.where("n_chars IS DISTINCT FROM length(text)").isEmpty()
        )
        ids_by_stage.append(values(docs, "doc_id"))
    assert ids_by_stage == [
        [None, 4, 4, 5, 5, 6],
        [None, 4, 5, 5, 6],
        [None, 4, 5, 6],
        [None, 4, 5, 6],
    ]
    assert (
        values(corpus_pipeline.pack(spark, docs, data_dir).where("piece = 0"), "doc_id")
        == ids_by_stage[-1]
    )
