import hashlib
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelytics.llm import bpe, queries, words
from panelytics.llm.merge_replay import Vocabulary, encode_words
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's we'll I'M  two   spaces \n\n\tend \x1c\x85\xa0\u2003 ",
    "<|endoftext|> 12345 ½ Ⅷ \x00",
    "日本語のテキスト, Ελληνικά, עברית, e\u0301, 👩‍👩‍👧 \ufffd",
    "a" * 30_001 + " " * 5000 + "ab" * 9000 + "!" * 7001,
    *[generate_text(1, 50)] * 2,
    generate_text(2, 200_000),
]


def build_reference_encoder(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=words.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.multilingual_vocabulary()


@pytest.fixture(scope="module")
def plain_splitter():
    """Wrap the default pattern in a group to force the pre-tokenizer to use regex matching."""
    return words.PreTokenizer(f"({words.SPLIT_PATTERN})")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("''  \n\xa0\x1c_srelLé1½.😀", max_size=30), max_size=10),
    st.binary(),
)
def test_fast_path_split_matches_regex(vocabulary, plain_splitter, texts, random_bytes):
    contents = pa.array([*texts, random_bytes], pa.binary())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "_PIECE_LENGTH", 8)
        actual, starts = vocabulary.splitter.split(contents)
    expected, expected_starts = plain_splitter.split(contents)
    assert actual.to_pylist() == expected.to_pylist() and list(starts) == list(
        expected_starts
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=40),
    st.lists(st.text("abc", min_size=1, max_size=24), min_size=1, max_size=12),
)
def test_encode_words_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    ranks = {bytes([byte]): byte for byte in range(256)}
    vocabulary = Vocabulary(
        ranks | {t.encode(): rank for rank, t in enumerate(tokens, 256)}
    )
    actual = encode_words(pa.array(texts, pa.binary()), vocabulary).to_pylist()
    assert actual == list(map(build_reference_encoder(vocabulary), texts))


@pytest.mark.parametrize("lexicon_bytes", [0, 2000, bpe.MAX_LEXICON_BYTES])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, lexicon_bytes
):
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(enumerate(EDGE_CASE_TEXTS), TEXT_SCHEMA)
    )
    encoded = bpe.encode_documents(docs, vocabulary, lexicon_bytes)
    rows = encoded.select("token_ids", bpe.decode("token_ids", vocabulary)).collect()
    encode = build_reference_encoder(vocabulary)
    assert rows == [
        (encode(text or ""), (text or "").encode()) for text in EDGE_CASE_TEXTS
    ]
    corpora.assert_conflicting_columns_preserved(encoded.drop("token_ids"))


def test_all_assigned_unicode_characters_match_tiktoken(spark, vocabulary):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(f"{c}'s 1{c}  {c}" for c in assigned[start::64]) for start in range(64)
    ]
    encoded = bpe.encode_documents(
        spark.createDataFrame(enumerate(texts), TEXT_SCHEMA), vocabulary
    )
    expected = list(map(build_reference_encoder(vocabulary), texts))
    assert encoded.toArrow()["token_ids"].to_pylist() == expected


def test_lexicon_keeps_most_frequent_words_within_size_limit(spark, vocabulary):
    docs = spark.createDataFrame(
        [(1, " often" * 9 + " twice once"), (2, " twice often")], TEXT_SCHEMA
    )
    for max_bytes, expected in [(1000, {b" often", b" twice"}), (20, {b" often"})]:
        lexicon = bpe.build_lexicon(docs, vocabulary, max_bytes)
        assert {row.word for row in lexicon.collect()} == expected


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([64],), (None,), ([64, None],), ([-1],), ([10**6],), ([],)]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(
        bpe.decode("ids", vocabulary)
    )
    assert [row[0] for row in decoded.collect()] == [b"a", None, None, None, None, b""]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_empty_table(spark, vocabulary):
    assert (
        bpe.encode_documents(
            spark.createDataFrame([], TEXT_SCHEMA), vocabulary
        ).collect()
        == []
    )


def test_query_matches_tiktoken_and_encodes_once(spark, sample_dir, vocabulary):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = build_reference_encoder(vocabulary)
    expected = []
    for doc in corpora.read_table_rows(sample_dir, "documents"):
        ids = encode(doc["text"])
        digests = sha256(",".join(map(str, ids))), sha256(doc["text"])
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.token_round_trip(spark, sample_dir)
    assert corpora.get_physical_plan(result).count("encode(") == 1
    assert_rows_equal(result, expected)
