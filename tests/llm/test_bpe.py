"""Test BPE encoding and decoding against the `tokenizers` package. All texts are synthetic."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.building import make_df, get_physical_plan, values
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    sort_rows,
    add_colliding_columns,
)
from tidebook.llm.bpe import (
    DEFAULT_FILE_NAME,
    BpeCodec,
    decode_documents,
    encode_documents,
)
from tidebook.llm.bpe_merges import build_merge_table, merge_words

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_BPE = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_FILE_NAME))
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    ".",
    ",",
    "'",
    "'s",
    "'LL",
    "'re",
    "!?",
    "7",
    "½",
    "the",
    "Word",
    "aaa",
    "É",
    "ß",
    "ÿ",
    "×",
    "e\u0301",
    "\u0338",
    "İ",
    "ΟΣ",
    "中文",
    "한",
    "\u1161",
    "👍🏽",
    "\x00",
    "<",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[DEFAULT_FILE_NAME, "byte_bpe_50k.json"])
def both(request) -> tuple[BpeCodec, Tokenizer]:
    return BpeCodec(TOKENIZER_DIR / request.param), Tokenizer.from_file(
        str(TOKENIZER_DIR / request.param)
    )


def assert_matches_reference_tokenizer(
    tokenizer_pair: tuple[BpeCodec, Tokenizer], texts: list[str]
) -> None:
    codec, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    for skip_special in (False, True):
        assert codec.decode(ids, skip_special).to_pylist() == reference.decode_batch(
            expected, skip_special_tokens=skip_special
        )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_code_points_adjacent_to_ascii_match_reference(both):
    assert_matches_reference_tokenizer(
        both,
        [
            f"A{chr(code)} {chr(code)}b.{chr(code)},\n{chr(code)}"
            for code in range(0x3100)
        ],
    )


def test_long_words_are_merged_without_splitting(both):
    rng = random.Random(1)
    alphabets = ("ab", "aaaaaaaaah", "etaoinshrdlu", "=-", "!!!!!!!!!.")
    assert_matches_reference_tokenizer(
        both,
        [
            "z" * 100_001,
            *("".join(rng.choices(alphabet, k=60_000)) for alphabet in alphabets),
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_batched_merges_match_sequential_merges_for_any_merge_order(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1, "c": 2}
    merges = []
    for _ in range(25):
        left, right = rng.choices([token for token in vocab if len(token) < 4], k=2)
        if seed % 2 or left + right not in vocab:
            vocab.setdefault(left + right, len(vocab))
            merges.append((left, right))
    if seed % 2:
        rng.shuffle(merges)
    table = build_merge_table(merges, vocab)
    model = models.BPE(vocab, merges)
    words = [
        "".join(rng.choices("abc", [8, 2, 1], k=rng.randint(1, 300)))
        for _ in range(100)
    ]
    expected = [[token.id for token in model.tokenize(word)] for word in words]
    symbols = np.array([vocab[letter] for letter in "".join(words)])
    tokens, counts = merge_words(symbols, np.array(list(map(len, words))), table)
    assert table.is_ordered == (seed % 2 == 0)
    assert (tokens.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_decoding_partial_characters_and_unknown_ids_matches_reference(both):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(300), rng.randrange(60_000)]) for _ in range(9)]
        for _ in range(500)
    ]
    assert both[0].decode(pa.array(id_lists)).to_pylist() == both[1].decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_supports_custom_pre_tokenization_and_rejects_unsupported_models(tmp_path):
    config = json.loads((TOKENIZER_DIR / "byte_bpe_50k.json").read_bytes())
    path = tmp_path / "changed.json"
    config["pre_tokenizer"]["add_prefix_space"], config["normalizer"] = True, {
        "type": "NFKD"
    }
    path.write_text(json.dumps(config))
    assert_matches_reference_tokenizer(
        (BpeCodec(path), Tokenizer.from_file(str(path))),
        ["word", "", "É ½<|endoftext|>x. y"],
    )
    config["model"]["dropout"] = 0.1
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(path)


@pytest.mark.parametrize("packed", [False, True])
def test_preserves_edge_case_rows_and_columns_without_shuffle(spark, packed):
    codec = BpeCodec()
    docs = add_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    result = decode_documents(
        encode_documents(docs, codec, "key", packed), codec, "key", "score"
    )
    assert "Exchange" not in get_physical_plan(result) and get_preserved_columns(
        result
    ) == set(COLLIDING_COLUMNS) - {"key", "score"}
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist() if packed else ids, text)
        for doc_id, ids, text in result.select("doc_id", "key", "score").collect()
    ]
    encoded = [
        (doc_id, WORD_BPE.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, ids, WORD_BPE.decode(ids, False)) for doc_id, ids in encoded
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(
        spark,
        "n int, token_ids array<long>",
        [(0, None), (1, []), (2, [None, -1, 320, 2**40])],
    )
    assert values(decode_documents(df, BpeCodec()), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "a</w>"),
    ]
    assert values(
        decode_documents(make_df(spark, "token_ids binary", [(None,)]), BpeCodec()),
        "decoded",
    ) == [""]
