"""Tests for tokenization, the perfect hash and the token store. Token IDs must match the `tokenizers` library."""

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import make_df, values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_docs_df,
    prose,
    add_colliding_columns,
)
from tidebook.llm.perfect_hash import PerfectHash
from tidebook.llm.token_files import TokenReader
from tidebook.llm.token_store import fetch_tokens, write_token_store
from tidebook.llm.tokenizer import DEFAULT_FILE_NAME, load_vocabulary

FRAGMENTS = [
    *"aZé中👍7.,'!<| \n\t\r\x00\x1f\x85\xa0\u180e\u2003\u3000",
    "  ",
    "'s",
    " the",
    "à",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = DEFAULT_FILE_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_encode(
    text: str | None, end_id: int = 2, name: str = DEFAULT_FILE_NAME
) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.fixture(scope="module", params=[DEFAULT_FILE_NAME, "word_bpe_49k.json"])
def named_encoder(request, spark):
    return (
        request.param,
        load_vocabulary(spark, get_tokenizer_path(request.param)).encoder(),
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    token_ids, token_counts = encoder.encode(pa.array(texts), 2)
    assert [
        chunk.tolist() for chunk in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ] == [reference_encode(text, 2, name) for text in texts]


def test_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr("tidebook.llm.tokenizer.MAX_CACHE_BYTES", 100)
    encoder = load_vocabulary(spark).encoder()
    for text in (prose(1, 300), prose(2, 129), prose(1, 300)):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == reference_encode(text)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(2**40 + 1)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros(2, np.uint64))


def test_store_writes_raw_ids_in_key_order_and_returns_only_stored_keys(
    spark, tmp_path
):
    texts = {(-3) ** n: prose(n, 3 * n) for n in range(39)}
    store_dir = tmp_path / "token store 100%"
    write_token_store(documents(spark, texts.items()), str(store_dir), end_id=2)
    expected = {doc_id: reference_encode(texts[doc_id]) for doc_id in sorted(texts)}
    payload = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("shards/*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token for ids in expected.values() for token in ids
    ]

    # Simulate a partial shard file left by a lost executor.
    (store_dir / "shards" / "000000-unfinished.bin").write_bytes(b"\x00")
    fetched_df = fetch_tokens(
        make_df(spark, "doc_id bigint", zip([*texts, None, *range(100, 600)])),
        str(store_dir),
    )
    offsets = np.cumsum([0, *map(len, expected.values())])
    assert values(fetched_df) == [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(expected.items(), offsets)
    ]
    reader = TokenReader(str(store_dir))
    assert reader[81].tolist() == expected[81]
    with pytest.raises(KeyError):
        reader[82]
    with pytest.raises(FileExistsError):
        write_token_store(make_docs_df(spark, ["again"]), str(store_dir), end_id=2)


def test_writes_all_edge_case_rows_and_widens_dtype_for_large_end_id(spark, tmp_path):
    write_token_store(
        add_colliding_columns(documents(spark, EDGE_CASE_ROWS)),
        str(tmp_path),
        end_id=70_000,
    )
    reader = TokenReader(str(tmp_path))
    assert reader.shard_starts[-1] == sum(
        len(reference_encode(text)) for _, text, _ in EDGE_CASE_ROWS
    )
    for doc_id in {row[0] for row in EDGE_CASE_ROWS} - {None}:
        assert reader[doc_id].tolist() in [
            reference_encode(text, 70_000)
            for key, text, _ in EDGE_CASE_ROWS
            if key == doc_id
        ]


def test_skewed_key_is_written_and_read_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidebook.llm.token_store.READS_PER_SLICE", 7)
    docs_df = spark.range(1_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 555) AS doc_id", "'same words' AS text"
    )
    write_token_store(docs_df, str(tmp_path), end_id=2)
    token_ids = reference_encode("same words")
    rows_per_shard = np.diff(TokenReader(str(tmp_path)).shard_starts) // len(token_ids)
    assert rows_per_shard.sum() == 1_000 and rows_per_shard.max() < 450

    fetched_rows = (
        fetch_tokens(docs_df, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [
        (row.start, row.token_ids) for row in fetched_rows if row.doc_id == 555
    ] == [(56 * len(token_ids), token_ids)] * 900
    assert (
        len(fetched_rows) == 1_000
        and np.bincount([row.task for row in fetched_rows]).max() < 450
    )


def test_reader_raises_on_truncated_shard(spark, tmp_path):
    write_token_store(make_docs_df(spark, ["some words"]), str(tmp_path), end_id=2)
    shard_path = next(Path(tmp_path, "shards").glob("*.bin"))
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(ValueError, match="smaller"):
        TokenReader(str(tmp_path))[0]
