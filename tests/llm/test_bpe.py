from __future__ import annotations

import os
import re
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.bpe import Vocabulary, decode, encode
from starmart.llm.queries import TOKENIZER_FILE, compute_token_digests
from tests.comparison import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows, generate_text

# Synthetic texts covering special tokens, contractions, combining accents, non-Latin scripts and unusual whitespace.
EDGE_CASE_TEXTS = [
    "It's <|endoftext|>done<|startoftext|> <|ENDOFTEXT|> we'LL see 'til 2024",
    "café ́alone ΟΔΟΣ İstanbul 日本語のテキスト 🙂🙂",
    "tab\tform\x0cfeed\r\nno break em\x1fsep\x00nul\u0085next  ",
    "x" * 5000,
    " ".join(["again and"] * 20000),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((10 + n, f"the {generate_text(n % 20, 40)} the") for n in range(30)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("broadcast_bytes", [0, 40_000])
def test_encode_matches_reference_for_each_join_strategy(
    spark, path, library, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    encoded_df = encode(
        make_corpus(spark, ROWS), Vocabulary.load(path), broadcast_bytes
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, encode_with_reference(library, text)) for doc_id, text in ROWS
    )


def test_encode_broadcasts_only_frequent_words(spark, path, monkeypatch):
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    encode(
        make_corpus(
            spark, [(n, f"often {generate_text(n // 2, 5)}") for n in range(20)]
        ),
        Vocabulary.load(path),
    )
    assert [row.word for df in broadcast_dfs for row in df.collect()] == ["often"]


def test_decode_uses_codegen_and_passes_flat_columns_to_python(spark, path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    decoded_df = decode(
        spark.range(3).selectExpr("id", "sequence(0, int(id)) AS ids"),
        Vocabulary.load(path),
    )
    query_execution = decoded_df._jdf.queryExecution()
    assert re.search(r"\*\(\d+\) Generate", query_execution.executedPlan().toString())
    assert "STRUCT" not in query_execution.analyzed().child().schema().toDDL()


def test_decode_preserves_token_order_across_array_sizes(spark, path, library):
    sizes = [1, 7, 8, 9, 2047, 2048, 2049, 4096, 4097]
    token_ids_df = make_df(spark, "size int", *zip(sizes)).selectExpr(
        "size", "sequence(1, size) AS ids"
    )
    expected = [
        (size, library.decode(list(range(1, size + 1)), skip_special_tokens=False))
        for size in sizes
    ]
    assert sort_rows(
        decode(token_ids_df, Vocabulary.load(path)).collect()
    ) == sort_rows(expected)


def test_decode_handles_input_with_only_ids_column(spark, path):
    decoded_df = decode(
        make_df(spark, "ids array<int>", ([0] * 9,), ([],), (None,)),
        Vocabulary.load(path),
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        [(" ".join("!" * 9),), ("",), ("",)]
    )


def test_encode_matches_reference_with_four_byte_ids(spark, path, library):
    encoded_df = encode(
        make_corpus(spark, ROWS), replace(Vocabulary.load(path), gap=1 << 16)
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, encode_with_reference(library, text)) for doc_id, text in ROWS
    )


def test_token_digests_match_reference(spark, library):
    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = encode_with_reference(library, text)
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    assert sort_rows(
        compute_token_digests(make_corpus(spark, ROWS)).collect()
    ) == sort_rows(build_expected_row(*row) for row in ROWS)


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark, path):
    rows = [("a", [0, None, -1, 10**6, 49407]), ("b", []), ("b", []), (None, None)]
    decoded_df = decode(
        make_df(spark, "position string, ids array<int>", *rows), Vocabulary.load(path)
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        [("a", "! <|endoftext|>"), ("b", ""), ("b", ""), (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_token_digests(make_corpus(spark, [])).collect() == []


def test_rejects_tokenizer_that_encodes_whitespace(path):
    with pytest.raises(ValueError, match="drops white space"):
        Vocabulary.load(path.with_name("byte_bpe_50k.json"))
