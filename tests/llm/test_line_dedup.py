import random
from collections import defaultdict

import numpy as np
import pytest

from panelytics.llm import line_dedup, queries, sql
from panelytics.llm.perfect_hash import PerfectHash
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, generate_text

FOOTER = "Subscribe to our newsletter for all of the latest offers"


def deduplicate_brute_force(rows, min_documents=5):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 40 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            canonical_doc_ids.get(normalize(line), doc_id) == doc_id for line in lines
        ]
        cleaned_text = text and "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
        yield doc_id, cleaned_text, len(lines), [
            n for n, keep in enumerate(keep_mask) if not keep
        ]


def make_edge_case_rows():
    rng = random.Random(0)
    pool = [generate_text(seed, 12) for seed in range(150)]
    rows = [
        (i, "\n".join(rng.choices(pool, k=6) + [generate_text(1000 + i, 12)]))
        for i in range(120)
    ]
    rows += [
        (200 + i, f" \t{FOOTER.upper()}\x0b\r\nshort\n\n{FOOTER}\n") for i in range(3)
    ]
    rows += [
        (210, FOOTER),
        (211, FOOTER),
        (211, FOOTER),
        (None, FOOTER),
        (-5, f"\xa0{FOOTER}"),
    ]
    rows += [
        (220 + i, f"{'é' * 39}\n{'𝔘' * 40}\n{'É' * 40 if i else 'é' * 40}")
        for i in range(5)
    ]
    rows += [(230, "x" * 50)] * 5 + [
        (231, "x" * 50),
        (240, None),
        (241, ""),
        (242, "\n"),
    ]
    return [*rows, (0, "\n".join([FOOTER, "own"] * 20_000))]


@pytest.mark.parametrize("n_keys", [1, 2, 63, 5000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) <= 5 * n_keys + 256


@pytest.mark.parametrize("min_documents", [2, 5])
def test_broadcast_lookup_matches_brute_force(spark, min_documents):
    docs = spark.createDataFrame(make_edge_case_rows(), TEXT_SCHEMA)
    index = line_dedup.build_line_index(docs, lines_per_shard=20)
    cleaned = line_dedup.drop_repeated_lines(docs, index, min_documents)
    assert index.n_shards > 5
    assert not any(
        operator in corpora.get_physical_plan(cleaned)
        for operator in ("Join", "Exchange")
    )
    assert_rows_equal(
        cleaned, deduplicate_brute_force(make_edge_case_rows(), min_documents)
    )


def test_sharded_lookup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 3000)
    docs = spark.createDataFrame(make_edge_case_rows(), TEXT_SCHEMA)
    index = line_dedup.build_line_index(docs, lines_per_shard=20)
    with corpora.disable_broadcast_joins(spark):
        cleaned = line_dedup.drop_repeated_lines(
            corpora.with_conflicting_columns(docs), index
        )
    assert_rows_equal(
        cleaned.select(*docs.columns, "n_lines", "dropped_lines"),
        deduplicate_brute_force(make_edge_case_rows()),
    )
    corpora.assert_conflicting_columns_preserved(cleaned)


def test_preserves_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF0A62' AS STRING) AS text")
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.build_line_index(docs))
    assert tuple(cleaned.selectExpr("hex(text)", "n_lines").first()) == ("61FF0A62", 2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], TEXT_SCHEMA)
    assert (
        line_dedup.drop_repeated_lines(
            docs, line_dedup.build_line_index(docs)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    path = f"{sample_dir}/documents.parquet"
    corpora.assert_matches_sql(result, sql.DEDUPLICATED_LINES, path, "documents")
