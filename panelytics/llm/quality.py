"""A text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each text is represented by binary hashed
n-gram features, scaled by their log-count ratio between good and bad texts. A linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).

N-grams are built from both words and word shapes. A shape encodes how a word starts and ends, or
its consecutive repeat count, which lets the model detect junk made of out-of-vocabulary words.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, xxhash64

from panelytics.functions.columns import ColumnOrName
from panelytics.llm.batches import (
    iter_values,
    to_list_array,
    limit_arrow_batch_size,
    iter_batch_slices,
    to_utf8_bytes,
    iter_word_chunks,
)
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint

MIN_QUALITY_SCORE = 0.3

# Hash words and shapes into separate ranges so the far more numerous words don't swamp the shapes.
_WORD_ORDERS = (1, 2)
_WORD_BITS = 18
_WORD_LENGTH = 1.0
_SHAPE_ORDERS = (1, 2, 3)
_SHAPE_BITS = 17
_SHAPE_LENGTH = 2.0
_MAX_REPEATS = 12
N_FEATURES = (1 << _WORD_BITS) + (1 << _SHAPE_BITS)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Hash texts in batches of `_GROUP_BYTES` to bound memory use. Each text counts as at least
# `_LEAST_BYTES`, so its index in the batch and a feature index fit in one 32-bit sort key.
_GROUP_BYTES, _LEAST_BYTES = 1 << 18, 64

# Character classes for word shapes: uppercase, digits and other letters. Punctuation is unchanged.
_BYTE_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Logistic slope that maps a margin of +1 to a score of 0.95, and -1 to 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    Log-count ratios always use all examples. Coordinate descent is sequential, so it runs in one
    task on a hash-based sample of at most `max_examples` distinct texts and `max_indicators` total
    n-grams (4 bytes each). Each class can use up to half of each limit.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 30
    max_examples: int = 20_000
    max_indicators: int = 16_000_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: a log-count ratio and weight per hashed n-gram, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Return a score from 0 to 1 (higher is better): the sigmoid of the full text's margin.

        Null, empty and blank texts have no n-grams and are scored by the intercept alone.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.array(
                [self._margin(features) for features in _extract_batch_features(texts)]
            )
            return pa.array(0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2))

        return quality_score(to_utf8_bytes(text))

    def _margin(self, features: np.ndarray) -> float:
        return (
            self.weights.take(features) @ _scale_features(features, self.ratios)
            + self.bias
        )


def build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `text` and `label` for documents with consistent 0/1 labels, ignoring other labels."""
    label = col(label_column)
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    return lookup_join(texts, consistent_labels.drop("highest"), ["id"]).select(
        "text", "label"
    )


def fit_quality_model(
    examples: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on rows of `text` and `label` (1 for good, 0 for bad).

    Other labels are ignored and null text is treated as empty. Duplicate examples contribute to the
    counts but are deduplicated for coordinate descent. If either class is missing, the model scores
    every text 0.5. Applies `limit_arrow_batch_size` to the session.
    """
    limit_arrow_batch_size(examples.sparkSession)

    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        batch_features = list(_extract_batch_features(texts))
        return to_list_array(
            np.concatenate(batch_features),
            np.array([len(features) for features in batch_features]),
        )

    features_df = checkpoint(
        examples.filter(col("label").isin(0, 1)).select(
            (col("label") == 1).alias("is_good"),
            xxhash64(to_utf8_bytes("text"), col("label") == 1).alias("draw"),
            featurize(to_utf8_bytes("text")).alias("features"),
        )
    )
    sample_keys = checkpoint(_sample_by_class(features_df, training))
    if sample_keys.select("is_good").distinct().count() < 2:
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 0.0)

    ratios = _log_count_ratios(features_df, training.smoothing)
    row_number = F.row_number().over(Window.partitionBy("draw").orderBy("is_good"))
    sample = features_df.join(broadcast(sample_keys), "draw", "left_semi").withColumn(
        "copy", row_number
    )
    train = partial(_train_partition, ratios=ratios, training=training)
    weights_df = (
        sample.filter("copy = 1").repartition(1).mapInArrow(train, "weight double")
    )
    solution = weights_df.toArrow()["weight"].to_numpy()
    return QualityModel(ratios, solution[:-1], float(solution[-1]))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_QUALITY_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score at least `min_score`. Each score depends only on that row's text."""
    return docs.filter(model.score(text_column) >= min_score)


def dual_coordinate_descent(
    examples: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Minimise |w|^2 / 2 + cost * total hinge loss and return the weights, intercept last.

    Each step solves exactly for one example's dual variable within [0, cost] and updates the weights
    along that example. The intercept is the weight of a constant feature of 1.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(training.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i].astype(np.intp)
            values = _scale_features(features, ratios)
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            dual = min(
                max(duals[i] - gradient / (values @ values + 1), 0.0), training.cost
            )
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[features] += step * values
                bias += step
                duals[i] = dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < training.tolerance:
            break
    return np.append(weights, bias)


def _train_partition(
    batches: Iterator[pa.RecordBatch], ratios: np.ndarray, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    sample = pa.Table.from_batches(batches)
    # Sort by sampling hash so the model does not depend on input row order.
    order = np.argsort(sample["draw"].to_numpy())
    examples = [features.values.to_numpy() for features in sample["features"]]
    signs = np.where(sample["is_good"].to_numpy(), 1.0, -1.0)
    solution = dual_coordinate_descent(
        [examples[i] for i in order], signs[order], ratios, training
    )
    yield pa.record_batch({"weight": solution})


def _sample_by_class(features_df: DataFrame, training: TrainingConfig) -> DataFrame:
    """Select a stratified sample: the lowest `draw` hashes per class, up to half of each limit."""
    budget = training.max_indicators // 2
    sizes = features_df.select("is_good", "draw", size("features").alias("size"))
    sizes = checkpoint(sizes.filter(col("size") <= budget).distinct())
    good, bad = (
        sizes.filter(col("is_good") == is_good)
        .orderBy("draw")
        .limit(training.max_examples // 2)
        for is_good in (True, False)
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("is_good").orderBy("draw"))
    return (
        good.union(bad)
        .withColumn("used", cumulative_size)
        .filter(col("used") <= budget)
    )


def _log_count_ratios(features_df: DataFrame, smoothing: float) -> np.ndarray:
    """Compute the log ratio of each n-gram's document frequency in good versus bad texts.

    Counts are rescaled to equal class sizes before smoothing, so an unseen n-gram is neutral.
    Each task pre-aggregates its counts, and only one row per feature is collected to the driver.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds the number of texts per class.
        counts = np.zeros((2, N_FEATURES + 1), np.int64)
        for batch in batches:
            for is_good, features in zip(
                iter_values(batch["is_good"]), batch["features"]
            ):
                counts[int(is_good)][np.append(features.values, N_FEATURES)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([seen, *counts[:, seen]], ["feature", "bad", "good"])

    totals = (
        features_df.mapInArrow(count_features, "feature long, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, N_FEATURES + 1))
    counts[:, totals["feature"].to_numpy()] = [
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    ]
    n_texts = counts[:, -1:]
    bad, good = counts[:, :-1] * (n_texts.min() / n_texts) + smoothing
    return np.log(good / bad)


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale a text's binary features by their log-count ratios.

    Word and shape features are each rescaled to a fixed L2 norm, so long and short texts are comparable.
    """
    values = ratios.take(features)
    n_words = features.searchsorted(1 << _WORD_BITS)
    for part, target_norm in (
        (values[:n_words], _WORD_LENGTH),
        (values[n_words:], _SHAPE_LENGTH),
    ):
        part *= target_norm / (math.sqrt(part @ part) or 1.0)
    return values


def _extract_batch_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's features. Short texts are batched to share array operations and word hashes."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _LEAST_BYTES)
    for batch_slice in iter_batch_slices(sizes, _GROUP_BYTES):
        if sizes[batch_slice.start] > _GROUP_BYTES:
            yield _extract_features(texts[batch_slice.start].as_py())
        else:
            # Splitting only inspects ASCII bytes, so the texts need not be valid UTF-8.
            words = pc.ascii_split_whitespace(
                texts[batch_slice].cast(pa.string(), safe=False)
            )
            yield from _extract_chunk_features(words.cast(pa.list_(pa.binary())))


def _extract_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of a full text."""
    features = np.empty(0, np.int32)
    for words in iter_word_chunks(text, max(*_WORD_ORDERS, *_SHAPE_ORDERS)):
        features = _sorted_unique(
            [features, *_extract_chunk_features(pa.array([words]))]
        )
    return features


def _extract_chunk_features(chunks: pa.ListArray) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each chunk of words, skipping empty words."""
    words = chunks.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    chunk_ids = (
        chunks.value_parent_indices().filter(is_word).to_numpy().astype(np.int32)
    )
    encoded = words.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    word_ids = encoded.indices.to_numpy()

    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64).take(
        word_ids
    )
    repeats = _count_consecutive_repeats(hashes, chunk_ids)
    shapes = np.where(
        repeats,
        np.minimum(repeats, _MAX_REPEATS),
        _encode_word_shapes(vocabulary).take(word_ids),
    )

    # Give each chunk a disjoint key range so a single sort handles all chunks.
    key_offsets = chunk_ids * N_FEATURES
    word_keys = _hash_ngrams(hashes, key_offsets, _WORD_ORDERS, _WORD_BITS)
    shape_keys = _hash_ngrams(
        shapes, key_offsets + (1 << _WORD_BITS), _SHAPE_ORDERS, _SHAPE_BITS
    )
    keys = _sorted_unique([*word_keys, *shape_keys])
    starts = keys.searchsorted(np.arange(len(chunks) + 1, dtype=np.int32) * N_FEATURES)
    return [
        keys[start:stop] - i * N_FEATURES
        for i, (start, stop) in enumerate(pairwise(starts))
    ]


def _encode_word_shapes(words: list[bytes]) -> np.ndarray:
    """Encode each word as the character classes of its first byte and last two bytes."""
    byte_classes = np.frombuffer(
        b" ".join([b"", *words, b""]).translate(_BYTE_CLASSES), np.uint8
    )
    (separators,) = (byte_classes == ord(" ")).nonzero()
    shape_bytes = np.ones((len(words), 8), np.uint8)
    shape_bytes[:, 0] = byte_classes[separators[:-1] + 1]
    shape_bytes[:, 1] = byte_classes[separators[1:] - 2]
    shape_bytes[:, 2] = byte_classes[separators[1:] - 1]
    return shape_bytes.view("<u8").ravel()


def _count_consecutive_repeats(hashes: np.ndarray, chunk_ids: np.ndarray) -> np.ndarray:
    """Count the identical words immediately preceding each word within its chunk."""
    positions = np.arange(len(hashes), dtype=np.uint64)
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (hashes[1:] != hashes[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])
    return positions - np.maximum.accumulate(positions * is_new)


def _hash_ngrams(
    tokens: np.ndarray, key_offsets: np.ndarray, orders: tuple[int, ...], bits: int
) -> Iterator[np.ndarray]:
    """Yield each order's n-gram hashes plus their chunk's key offset. N-grams never span chunks."""
    hashes_by_order = {1: tokens * _GOLDEN_RATIO}
    for order in range(2, max(orders) + 1):
        prefixes = hashes_by_order[order - 1][:-1]
        hashes_by_order[order] = (
            (prefixes ^ prefixes >> 29) + tokens[order - 1 :]
        ) * _GOLDEN_RATIO
    for order in orders:
        hashes = (hashes_by_order[order] >> 64 - bits).astype(np.int32)
        start_offsets = key_offsets[: len(hashes)]
        end_offsets = key_offsets[order - 1 :]
        yield (hashes + start_offsets)[start_offsets == end_offsets]


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate, sort and deduplicate the arrays. Faster than `np.unique`."""
    values = np.concatenate(arrays)
    values.sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values.compress(is_new)
