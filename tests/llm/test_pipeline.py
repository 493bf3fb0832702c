import hashlib

import pytest

import corpus_pipeline
from clickmill.llm.tokens import decode_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_prose,
)
from tests.support import make_df, collect_tuples

BENCHMARK_ITEM = generate_prose(900, 30)


def write_tables(spark, tables_dir, rows):
    docs_df = make_documents_df(spark, rows)
    docs_df.withColumn("n_chars", docs_df.doc_id).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("is_large", [False, True])
def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("no_broadcasts")
    clean_texts = {n: generate_prose(n, 80 + 20 * n) for n in range(30)} | {
        None: generate_prose(30, 50_000)
    }
    # The email address is synthetic.
    pii_text = f"{generate_prose(31, 100)} jo@example.org"
    rows = [
        *clean_texts.items(),
        (100, generate_prose(32, 100).replace(" ", "### ")),
        (0, clean_texts[0]),
        (101, clean_texts[1]),
        (102, replace_random_words(clean_texts[20], 0, 2)),
        (103, f"{generate_prose(33, 100)} {BENCHMARK_ITEM}"),
        (104, pii_text),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    expected_texts = clean_texts | {104: pii_text.replace("jo@example.org", "[EMAIL]")}
    expected = {doc_id: text.encode() for doc_id, text in expected_texts.items()}
    assert result_df.count() == len(expected)
    assert (
        dict(collect_tuples(decode_tokens(result_df), "doc_id", "decoded")) == expected
    )
    for doc_id, digest in collect_tuples(result_df, "doc_id", "decoded_sha256"):
        assert digest == hashlib.sha256(expected[doc_id]).hexdigest()


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    tables_dir = write_tables(
        spark,
        tmp_path,
        [*EDGE_CASE_TEXTS, (None, None), (None, None), generate_prose(1, 90)],
    )
    docs_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, tables_dir)
        assert result_df.dtypes == docs_df.dtypes
        row_counts.append(len(result_df.collect()))
    assert row_counts == [1, docs_df.count() - 1, docs_df.count(), docs_df.count()]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
