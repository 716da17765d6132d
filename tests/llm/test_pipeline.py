import pytest

import corpus_pipeline
from stopwise.llm import bpe
from stopwise.llm.jobs import TRAINING_RANKS
from stopwise.llm.vocabulary import read_rank_file, resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)


def run_pipeline(spark, data_dir, docs_df, labels: list[tuple]):
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return bpe.decode(
        corpus_pipeline.run(spark, str(data_dir)),
        read_rank_file(resolve_tokenizer_path(TRAINING_RANKS)),
    ).collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)}
    # The low-quality documents and the password are synthetic test data.
    low_quality_docs = {
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    duplicate_docs = {
        200: clean_docs[1],
        201: replace_random_words(clean_docs[2], 1, 0),
    }
    docs_with_secrets = {
        300: f"{generate_text(300, 100)} password=made-up-0 {generate_text(301, 99)}"
    }
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in [*clean_docs, *low_quality_docs]
        if doc_id % 4
    ]
    actual = run_pipeline(
        spark,
        tmp_path,
        documents(
            spark,
            list(
                (
                    clean_docs | low_quality_docs | duplicate_docs | docs_with_secrets
                ).items()
            ),
        ),
        labels,
    )
    expected = clean_docs | {
        300: docs_with_secrets[300].replace("password=made-up-0", "<REDACTED>")
    }
    assert {row.doc_id: row.decoded.decode() for row in actual} == expected
    assert len(actual) == pytest.approx(1.5 * len(expected), abs=1)
    assert all(
        row.n_chars == len(expected[row.doc_id]) and row.n_tokens == len(row.token_ids)
        for row in actual
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path, rows):
    actual = run_pipeline(
        spark,
        tmp_path,
        corpus.with_conflicting_columns(documents(spark, rows)),
        [(4, None)],
    )
    assert bool(actual) == bool(rows)
    assert {(row.doc_id, row.decoded.decode()) for row in actual} <= {
        (doc_id, text or "") for doc_id, text, _ in rows
    }
    assert all(
        row[name] == "mine"
        for row in actual
        for name in {*corpus.CONFLICTING_COLUMNS} - {"token_ids", "n_tokens"}
    )
