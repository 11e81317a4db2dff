import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from larder.errors import ConfigError
from larder.llm import bpe, queries
from larder.llm.sentencepiece_model import read_ranks, serialise_model
from tests.llm.corpus import (
    documents,
    create_dataframe,
    has_passthrough_columns,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, connect_duckdb, physical_plan

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def vocabulary(name=queries.VOCABULARY_FILE):
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], name))


def make_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    settings = {
        "pat_str": bpe.PRE_TOKEN_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


@pytest.mark.parametrize(
    "name", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, as_if_large, name):
    rng, tokens = random.Random(0), vocabulary(name)
    parts = [
        *"    \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000'sT1.é€あ😀\x00▁Ā",
        "'ll",
        "the",
        "<unk>",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(1500)]
    rows += [
        *make_edge_case_documents(),
        (-1, "<|endoftext|>"),
        (-2, "ab" * 20_000),
        (-3, " " * 999),
    ]
    model = serialise_model(tokens)
    tiktoken_encode = make_tiktoken_encoder(tokens)

    actual = bpe.decode(bpe.encode(documents(spark, rows), model), model).collect()
    assert len(actual) == len(rows) and has_passthrough_columns(actual)
    for row in actual:
        assert row.token_ids == tiktoken_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_pre_tokenisation_matches_tiktoken_across_code_points(spark):
    # Each character follows a letter and a digit, and merges with them if pre-tokenisation allows.
    tokens = [
        *BYTE_TOKENS,
        *(bytes([first, byte]) for first in b"a1" for byte in range(256)),
    ]
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = [(n, "".join(f"a{char}1{char}" for char in chars[n::64])) for n in range(64)]
    tiktoken_encode = make_tiktoken_encoder(tokens)
    actual = (
        bpe.encode(documents(spark, rows), serialise_model(tokens))
        .toArrow()
        .to_pylist()
    )
    assert [
        row["doc_id"]
        for row in actual
        if row["token_ids"] != tiktoken_encode(row["text"])
    ] == []


def test_ties_merge_leftmost_and_in_vocabulary_pre_tokens_skip_merging(spark):
    model = serialise_model([*BYTE_TOKENS, b"aa", b"xyz"])
    encoded = bpe.encode(documents(spark, [(1, "aaa"), (2, "xyz"), (3, "xyzz")]), model)
    expected = [(1, [256, 97]), (2, [257]), (3, list(b"xyzz"))]
    assert_rows_equal(encoded.select("doc_id", "token_ids"), expected)


def test_decode_returns_bytes_and_rejects_unknown_ids(spark):
    def decode_ids(*id_lists):
        df = create_dataframe(
            spark, [(ids,) for ids in id_lists], "token_ids array<int>"
        )
        return sorted(
            row.decoded
            for row in bpe.decode(df, serialise_model(BYTE_TOKENS)).collect()
        )

    assert decode_ids(None, [], [0xC3], [65, None, 66]) == [b"", b"", b"AB", b"\xc3"]
    assert decode_ids() == []
    with pytest.raises(Exception, match="out of bounds"):
        decode_ids([256])


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ConfigError):
        serialise_model(BYTE_TOKENS[1:])


def test_query_hashes_ids_and_text_and_encodes_once(spark, sample_dir):
    tiktoken_encode = make_tiktoken_encoder(vocabulary())
    expected = []
    for doc_id, text in (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = tiktoken_encode(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    result = queries.token_digests(spark, sample_dir)
    assert physical_plan(result).count(
        "encode("
    ) == 1 and "Exchange" not in physical_plan(result)
    assert_rows_equal(result, expected)
