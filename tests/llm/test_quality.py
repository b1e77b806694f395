import zlib
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from panelytics.llm import quality, queries
from panelytics.llm.quality import TrainingConfig
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, generate_text

EXAMPLE_SCHEMA = "text string, label int"


def generate_spam(seed, n_words):
    """Generate synthetic spam: all-caps words for odd seeds, repeated words for even seeds."""
    words = generate_text(seed, n_words).split()
    uppercase_words = [f"{word.upper()}!!" for word in words]
    return " ".join(
        uppercase_words if seed % 2 else [words[i // 10] for i in range(n_words)]
    )


def make_training_examples():
    positives = [(generate_text(seed, 20 + seed), 1) for seed in range(120)]
    return (
        positives
        + [(generate_spam(seed, 20 + seed), 0) for seed in range(40)]
        + [(None, 1), ("x", None)]
    )


def compute_reference_ngrams(text: bytes) -> list[int]:
    """Compute a text's hashed n-gram feature indices without vectorization."""
    words, shapes, features = text.split(), [], set()
    for word, run in groupby(words):
        byte_classes = (b" " + word).translate(quality._BYTE_CLASSES)
        shapes.append(
            int.from_bytes(byte_classes[1:2] + byte_classes[-2:] + b"\1" * 5, "little")
        )
        shapes += [min(repeat, 12) for repeat in range(1, len(list(run)))]
    hashes = [xxhash.xxh3_64_intdigest(word) for word in words]
    for symbols, max_n, bits, offset in ((hashes, 2, 18, 0), (shapes, 3, 17, 1 << 18)):
        for start in range(len(symbols)):
            ngram_hash = 0
            for symbol in symbols[start : start + max_n]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 29) + symbol)
                    * 0x9E3779B97F4A7C15
                    % 2**64
                )
                features.add(offset + (ngram_hash >> 64 - bits))
    return sorted(features)


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_quality_model(
        spark.createDataFrame(make_training_examples(), EXAMPLE_SCHEMA)
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=12)
    signs = rng.choice([-1.0, 1.0], 60)
    feature_sets = [np.flatnonzero(rng.random(12) < 0.4) for _ in signs]
    matrix = np.array(
        [np.isin(np.arange(12), features) * ratios for features in feature_sets]
    )
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)

    def objective(w):
        return w @ w / 2 + np.maximum(0, 1 - signs * (matrix @ w[:-1] + w[-1])).sum()

    config = TrainingConfig(tolerance=1e-9, max_epochs=3000)
    weights = quality.dual_coordinate_descent(feature_sets, signs, ratios, config)
    perturbed_weights = weights + rng.normal(scale=1e-3, size=(2000, 13))
    assert objective(weights) <= min(map(objective, perturbed_weights)) + 1e-7


def test_ratios_use_all_examples_regardless_of_sampling(spark, model):
    counts = np.zeros((2, quality.N_FEATURES))
    for text, label in make_training_examples()[:-1]:
        counts[label, quality._extract_features((text or "").encode())] += 1
    expected = np.log((counts[1] * 40 / 121 + 1) / (counts[0] + 1))
    examples_df = spark.createDataFrame(make_training_examples(), EXAMPLE_SCHEMA)
    sampled_model = quality.fit_quality_model(
        examples_df, TrainingConfig(max_examples=20, max_indicators=1000)
    )
    assert np.allclose(model.ratios, expected) and np.allclose(
        sampled_model.ratios, expected
    )
    assert 0 < np.count_nonzero(sampled_model.weights) <= 1000


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_ngrams_are_independent_of_other_texts_in_batch(kind):
    # Synthetic edge cases: blank texts, repeats across texts, unusual whitespace and invalid UTF-8.
    edge_cases = [
        b"",
        b" \n",
        b"a",
        b"a",
        b"a a",
        b" a\x0bB\x1cc\xc2\xa0d\r\n",
        b"\xff \0",
        b"go " * 20,
    ]
    long_texts = [generate_text(1, 60_000).encode(), b" " * 300_000]
    texts = [
        *edge_cases,
        *long_texts,
        *edge_cases * 1000,
        *(generate_spam(seed, 50).encode() for seed in range(9)),
    ]
    actual = [
        features.tolist()
        for features in quality._extract_batch_features(pa.array(texts, kind))
    ]
    assert actual == [compute_reference_ngrams(text) for text in texts]


def test_batch_of_short_texts_hashes_each_distinct_word_once():
    texts = pa.array([b"one two three"] * 500)
    with patch.object(
        xxhash, "xxh3_64_intdigest", wraps=xxhash.xxh3_64_intdigest
    ) as digest_spy:
        assert len(list(quality._extract_batch_features(texts))) == 500
    assert digest_spy.call_count == 3


def test_model_does_not_depend_on_partitions(spark, model):
    shuffled_df = spark.createDataFrame(
        make_training_examples()[::-1], EXAMPLE_SCHEMA
    ).repartition(3)
    assert np.array_equal(quality.fit_quality_model(shuffled_df).weights, model.weights)


def test_filter_keeps_clean_texts_and_scores_without_truncation(spark, model):
    clean_rows = [(1, generate_text(500, 80))] * 2 + [
        (None, generate_text(501, 9)),
        (2, generate_text(502, 90_000)),
    ]
    trailing_spam_text = generate_text(503, 5) + " " * 600_000 + generate_spam(505, 300)
    rows = [
        *clean_rows,
        (3, generate_spam(600, 80)),
        (4, generate_spam(601, 80)),
        (5, trailing_spam_text),
    ]
    docs = corpora.with_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA))
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    corpora.assert_conflicting_columns_preserved(filtered_df)


def test_null_and_blank_texts_get_same_score(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], TEXT_SCHEMA)
    (score,) = {row[0] for row in docs.select(model.score("text")).collect()}
    assert 0 < score < 1


@pytest.mark.parametrize("rows", [[], [("only good", 1), ("unknown", 2)]])
def test_score_is_neutral_when_a_class_is_missing(spark, rows):
    model = quality.fit_quality_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert (
        spark.range(1).select(model.score(lit(generate_spam(1, 50)))).first()[0] == 0.5
    )


def test_training_examples_use_only_consistent_labels(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")], TEXT_SCHEMA
    )
    labels = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (None, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    assert_rows_equal(
        quality.build_training_examples(docs, labels_df), [("a", 1), ("d", 0)]
    )


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(corpora.read_table_rows(sample_dir, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        r
        for r in corpora.read_table_rows(sample_dir, "labels")
        if scores[r["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scores[r["doc_id"]].predicted for r in held_out if r["quality"] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0

    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scores.values())
