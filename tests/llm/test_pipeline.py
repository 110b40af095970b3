"""End-to-end tests for the corpus pipeline. The documents and their insults are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.queries import compute_token_digests
from tests.comparison import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    words,
)


def generate_sentences(seed: int, insult: str = "") -> str:
    rng = Random(seed)
    return " ".join(
        f"{insult} {' '.join(rng.choices(words(1, 400), k=8))}." for _ in range(6)
    )


def write_tables(
    spark, folder, docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    tables = {
        "documents": make_corpus(spark, docs).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": make_df(spark, "doc_id bigint, toxic int", *labels),
        "benchmark": make_corpus(spark, benchmark_items, "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def stage_results(monkeypatch) -> list:
    results = []
    original_settle = corpus_pipeline.settle

    def record_stage_result(df):
        results.append(original_settle(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", record_stage_result)
    return results


def test_each_stage_removes_only_targeted_content(spark, tmp_path, stage_results):
    labelled_docs = [
        (n, generate_sentences(n, "numbskull" * (n % 3 == 0))) for n in range(90)
    ]
    shared_words = words(2, 300)
    rewrapped_text = "\n".join(
        " ".join(shared_words[start : start + 20]) for start in range(0, 300, 20)
    )
    injected_docs = [
        (100, f"{generate_sentences(100)}\nAll rights reserved."),
        (101, f"ALL RIGHTS RESERVED\n{generate_sentences(101)}"),
        (102, " ".join(shared_words)),
        (103, rewrapped_text),
        (
            104,
            f"{generate_sentences(104)} {generate_text(3, 25)} {generate_sentences(105)}",
        ),
    ]
    docs = [*labelled_docs, *injected_docs, *EDGE_CASE_ROWS]
    folder = write_tables(
        spark,
        tmp_path,
        docs,
        [(n, int(n % 3 == 0)) for n in range(90)],
        [(1, generate_text(3, 25))],
    )
    result = corpus_pipeline.run(spark, folder).collect()

    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_results)
    ids_by_stage = [
        {row.doc_id for row in stage_df.collect()}
        for stage_df in (input_df, *stage_results)
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [set(range(0, 90, 3)), set(), {103, 901, 902}, {104}]
    cleaned_row = stage_results[-1].filter("doc_id = 101").first()
    assert (cleaned_row.text, cleaned_row.n_chars) == (
        generate_sentences(101),
        len(generate_sentences(101)),
    )
    assert sort_rows(result) == sort_rows(
        compute_token_digests(stage_results[-1]).collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
