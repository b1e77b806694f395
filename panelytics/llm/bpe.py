"""Byte-level BPE encoding and decoding of a corpus, with tiktoken-compatible token ids.

Merges are applied to the distinct words of the corpus rather than to each text. Spark counts words
across all documents and encodes each repeated word once to build a lexicon, which serves as a
lookup table for encoding documents. The lexicon has a size limit. Rare words that are missing from
it are encoded on the fly in the same way, so the limit affects performance but never the ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    length,
    lit,
    log2,
    pmod,
    xxhash64,
)

from panelytics.functions.columns import ColumnOrName, as_column
from panelytics.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    limit_arrow_batch_size,
    release_memory,
    iter_batch_slices,
    to_utf8_bytes,
)
from panelytics.llm.merge_replay import Vocabulary, encode_words
from panelytics.llm.rows import ROW_COLUMN, pack_rows, unpack_rows
from panelytics.llm.words import PreTokenizer
from panelytics.runtime import checkpoint

MAX_LEXICON_BYTES = 8 << 20
_ENTRY_OVERHEAD_BYTES = 8
_LEXICON_SHARD_BYTES = 1 << 20
_TEXT_BYTES_PER_BATCH = BATCH_BYTES + (1 << 20)
_TOKENS_PER_BATCH = 1 << 18


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_lexicon_bytes: int = MAX_LEXICON_BYTES,
    text_column: str = "text",
    also_decode: bool = False,
) -> DataFrame:
    """Add `token_ids` for the full text, encoding each match of the split pattern separately.

    `also_decode` adds `decoded`, the output of `decode`, without a second pass through Python.

    Special tokens are not supported and are encoded as ordinary text. Null or empty text yields an
    empty array, and invalid UTF-8 bytes are treated as U+FFFD. Each row, including duplicates, is
    encoded independently within its partition. An empty input produces an empty result.

    Calls `limit_arrow_batch_size` on the session.
    """
    limit_arrow_batch_size(docs.sparkSession)
    lexicon = build_lexicon(docs, vocabulary, max_lexicon_bytes, text_column)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        lexicon.toArrow().combine_chunks()
    )

    @arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = pa.concat_arrays(
            [
                _encode(batch, vocabulary, broadcast_lexicon.value)
                for batch in _split_into_batches(texts)
            ]
        )
        decoded = (
            _decode(ids, vocabulary.tokens)
            if also_decode
            else pa.nulls(len(ids), "binary")
        )
        release_memory()
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the ids.
    rows = pack_rows(
        docs, result=encode.asNondeterministic()(to_utf8_bytes(text_column))
    )
    output_columns = ["token_ids", "decoded"] if also_decode else ["token_ids"]
    return unpack_rows(rows.select(ROW_COLUMN, "result.*"), *output_columns)


def decode(token_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; return null if the array is null or has a null or unknown id."""
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode_batch(sequences: pa.Array) -> pa.Array:
        return _decode(sequences, tokens)

    return decode_batch(as_column(token_ids))


def count_words(
    docs: DataFrame, pre_tokenizer: PreTokenizer, text_column: str = "text"
) -> DataFrame:
    """Return each distinct `word` in the corpus, as bytes, with its `count`."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _split_into_batches(batch[0]):
                words, _ = pre_tokenizer.split(texts)
                yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
            release_memory()

    partial_counts = docs.select(to_utf8_bytes(text_column)).mapInArrow(
        count_partition_words, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_bytes: int = MAX_LEXICON_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Map each repeated `word` to its `token_ids`, keeping the most frequent within `max_bytes`.

    The limit applies to the words. It also bounds the ids, since no word has more ids than bytes.
    """

    def encode_shard(shard: pa.Table) -> pa.Table:
        words = shard["word"].combine_chunks()
        return pa.table({"word": words, "token_ids": encode_words(words, vocabulary)})

    repeated_words = checkpoint(
        count_words(docs, vocabulary.splitter, text_column)
        .filter("count > 1")
        .select("word", floor(4 * log2("count")).alias("band"))
    )
    # With four frequency bands per power of two, this collects at most 256 rows.
    band_sizes = (
        repeated_words.groupBy("band")
        .agg(F.sum(length("word") + _ENTRY_OVERHEAD_BYTES))
        .collect()
    )
    bands, band_bytes = (
        np.array(sorted(band_sizes, reverse=True), np.int64).reshape(-1, 2).T
    )
    within_limit = np.cumsum(band_bytes) <= max_bytes
    n_shards = int(band_bytes[within_limit].sum()) // _LEXICON_SHARD_BYTES + 1
    return (
        repeated_words.filter(col("band").isin(bands[within_limit].tolist()))
        .groupBy(pmod(xxhash64("word"), lit(n_shards)))
        .applyInArrow(encode_shard, "word binary, token_ids array<int>")
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary, lexicon: pa.Table) -> pa.ListArray:
    words, text_offsets = vocabulary.splitter.split(texts)
    words = words.dictionary_encode()
    distinct_words = words.dictionary
    entry_indices = np.array(pc.index_in(distinct_words, lexicon["word"]).fill_null(-1))
    is_rare = entry_indices < 0
    entry_indices[is_rare] = len(lexicon) + np.arange(is_rare.sum())
    rare_token_ids = encode_words(distinct_words.filter(is_rare), vocabulary)
    entries = pa.concat_arrays(
        [*lexicon["token_ids"].cast(rare_token_ids.type).chunks, rare_token_ids]
    )
    ids_per_word = entries.take(entry_indices).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )


def _decode(sequences: pa.ListArray, tokens: pa.Array) -> pa.Array:
    lengths = sequences.value_lengths().fill_null(0).to_numpy()
    decoded_batches = []
    for batch_slice in iter_batch_slices(lengths, _TOKENS_PER_BATCH):
        ids = sequences[batch_slice].flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        token_bytes = tokens.take(pc.if_else(is_known, ids, None))
        decoded_batches.append(
            pc.binary_join(to_list_array(token_bytes, lengths[batch_slice]), b"")
        )
    return pc.if_else(sequences.is_valid(), pa.concat_arrays(decoded_batches), None)


def _split_into_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[batch_slice]
        for batch_slice in iter_batch_slices(
            pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
        )
    )
