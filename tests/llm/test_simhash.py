import random
import re
from itertools import combinations

import pytest
import xxhash

from panelytics.llm import queries, simhash
from panelytics.llm.simhash import SimHashConfig
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, generate_text, find_connected_components


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def deduplicate_brute_force(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_hamming_pairs(set(fingerprints), 4)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if components[other] == components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (i for i in member_ids if i is not None), default=None
        )


def make_edge_case_rows():
    base_text = generate_text(1, 2000)
    rows = [(50 - i, f"{base_text} {generate_text(i, i)}") for i in range(30)]
    rows += [(60, None), (61, ""), (62, " \t\n")]
    rows += [(63, "One  two"), (64, "one\ntwo"), (65, "É\xa0é")]
    rows += [(70, generate_text(2, 50))] * 3 + [
        (70, generate_text(3, 50)),
        (71, generate_text(3, 50).replace("k", "K")),
    ]
    rows += [
        (None, generate_text(4, 50)),
        (None, generate_text(5, 50)),
        (None, base_text),
    ]
    return [*rows, (80, generate_text(6, 50_000))]


def test_edge_case_clusters_match_brute_force(spark):
    actual = simhash.cluster_near_duplicates(
        spark.createDataFrame(make_edge_case_rows(), TEXT_SCHEMA)
    )
    expected = [
        (i, to_signed_int64(fp), group)
        for i, fp, group in deduplicate_brute_force(make_edge_case_rows())
    ]
    assert len({fp for _, fp, group in expected if group == expected[0][2]}) > 3
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(block_size=8),
        SimHashConfig(grid_radius=2),
        SimHashConfig(max_distance=3, segment_bits=8, grid_radius=0),
        SimHashConfig(max_distance=6, segment_bits=4),
    ],
)
def test_range_join_preserves_connected_components(spark, settings):
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(500)]]
    neighbours = [
        flip_random_bits(c, settings.max_distance + (i % 4 == 0))
        for i, c in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(2, 6)) for _ in range(300)
    ]
    fingerprints = {
        to_signed_int64(value) for value in centres + neighbours + dense_cluster
    }
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = simhash.build_fingerprint_edges(nodes, settings).collect()
    expected = find_hamming_pairs(fingerprints, settings.max_distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), TEXT_SCHEMA)
    )
    with corpora.disable_broadcast_joins(spark):
        deduplicated_df = simhash.drop_near_duplicates(docs)
    groups = deduplicate_brute_force(make_edge_case_rows())
    expected = {
        row
        for row, (doc_id, _, group) in zip(make_edge_case_rows(), groups)
        if doc_id == group
    }
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert (
        simhash.cluster_near_duplicates(
            spark.createDataFrame([], TEXT_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in corpora.read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in deduplicate_brute_force(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)
