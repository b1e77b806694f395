import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm import corpora

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved, and no part of this page may be copied."


def run_stages(spark, docs, data_dir, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        results[name] = docs = spark.read.parquet(f"{folder}/{name}")
    return results


def ids(docs):
    return sorted(row.doc_id for row in docs.filter("doc_id < 1000").collect())


@pytest.fixture(scope="module")
def clean_texts(sample_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in corpora.read_table_rows(sample_dir, "labels")
        if row["quality"]
    }
    docs = [
        doc
        for doc in corpora.read_table_rows(sample_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    lines = {max(doc["text"].split("\n"), key=len) for doc in docs}
    return sorted(line for line in lines if len(line) > 500)[::3][:45]


def test_each_stage_handles_target_cases_and_preserves_clean_documents(
    spark, sample_dir, tmp_path, clean_texts
):
    texts = dict(enumerate(clean_texts[:44]))
    texts |= {i: f"{texts[i]}\n{FOOTER}" for i in range(5)}
    # Add a duplicate that differs only in whitespace and a synthetic low-quality, all-caps document.
    texts |= {
        100: texts[10].replace(" ", "  "),
        101: texts[11].upper().replace(" ", "!! "),
    }
    rows = [
        (i, text, "en", "small" if i < 4 else "large", len(text))
        for i, text in texts.items()
    ]
    rows += [
        rows[20],
        (None, clean_texts[44], None, None, None),
        (1000, None, None, None, None),
    ]
    rows += [(1001, "", "en", None, 0)]
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("n_lines", "slot", "component_id")}
    )

    results = run_stages(spark, docs, sample_dir, tmp_path)
    filtered, stripped, deduplicated, mixed, encoded = results.values()
    for result in (filtered, stripped, deduplicated, mixed):
        assert result.dtypes == docs.dtypes
    assert ids(filtered) == ids(stripped) == sorted([*range(44), 20, 100])
    expected = [(i, clean_texts[i]) for i in range(4)] + [(4, texts[4])]
    actual = stripped.filter("doc_id < 5").select("doc_id", "text", "n_chars")
    assert_rows_equal(actual, [(i, text, len(text)) for i, text in expected])
    assert (
        ids(deduplicated) == list(range(44))
        and deduplicated.filter("doc_id IS NULL").count() == 1
    )
    assert ids(mixed) == list(range(44)) and mixed.count() == deduplicated.count()
    assert ids(encoded) == ids(mixed) and encoded.filter("NOT is_lossless").isEmpty()
    corpora.assert_conflicting_columns_preserved(encoded)


def test_empty_table_passes_through_all_stages(spark, sample_dir, tmp_path):
    results = run_stages(
        spark, spark.createDataFrame([], DOCUMENT_SCHEMA), sample_dir, tmp_path
    )
    assert all(result.isEmpty() for result in results.values())


def test_run_encodes_deduplicated_high_quality_documents(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    low_quality_ids = {
        row["doc_id"]
        for row in corpora.read_table_rows(sample_dir, "labels")
        if not row["quality"]
    }
    assert len(rows) > len(corpora.read_table_rows(sample_dir, "documents")) / 2
    assert len({tuple(row.token_ids) for row in rows}) == len(rows)
    assert all(row.is_lossless and row.doc_id not in low_quality_ids for row in rows)
