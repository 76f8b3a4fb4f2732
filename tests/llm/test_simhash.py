"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from metrogauge.llm.gray_index import GrayIndex
from metrogauge.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    create_df_with_conflicting_columns,
    generate_text,
    count_shuffles_with_column,
    words_of,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return bits[
        np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ].tolist()


def generate_clustered_fingerprints(size):
    rng = random.Random(size)
    fingerprints = [
        0,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(size // 5)),
    ]
    while len(fingerprints) < size:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints[-40:] + fingerprints)
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("size", [1, 6, 17, 700])
@pytest.mark.parametrize("limit", [0, 2, 5])
def test_gray_index_matches_brute_force(size, limit):
    fingerprints = np.array(generate_clustered_fingerprints(size)[:size], np.uint64)
    batches = GrayIndex(fingerprints).within(fingerprints, limit)
    pairs = [
        pair for batch in batches for pair in fingerprints[np.transpose(batch)].tolist()
    ]
    assert sorted(pairs) == find_pairs_within_distance(fingerprints, limit)


def test_sharding_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(1500)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_hamming_links(
        spark.createDataFrame(zip(signed), "fingerprint long"), 3, shard_size=70
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = generate_text(rng, 900).split()
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "two words",
        "a b c d",
        generate_text(rng, 20_000),
    ]
    texts += ["the same\tSHORT text"] * 40
    for _ in range(40):
        words[rng.randrange(900)] = generate_text(rng, 1)
        texts.append(" ".join(words))
    return [
        *enumerate(texts),
        (None, "one"),
        (None, "nameless and alone"),
        (7, "two words"),
    ]


def test_near_duplicates_are_grouped_transitively(strained_spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 4
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        )
        expected.append(
            (
                doc_id,
                fingerprint,
                min(
                    (member_id for member_id in member_ids if member_id is not None),
                    default=None,
                ),
            )
        )
    documents_df = create_df_with_conflicting_columns(strained_spark, rows).withColumn(
        "fingerprint", F.lit("stale")
    )
    actual = find_near_duplicate_groups(documents_df, shard_size=5).collect()
    assert to_multiset(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        0,
        1,
        2,
    ) == to_multiset(expected, 0, 1, 2)

    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert to_multiset(deduplicated_rows, "doc_id") == dict.fromkeys(
        to_multiset(expected, 2), 1
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_deduplication_shuffles_text_once(strained_spark, rows):
    deduplicated_df = drop_near_duplicates(
        create_df_with_conflicting_columns(strained_spark, rows[:9])
    )
    assert count_shuffles_with_column(deduplicated_df, "row") == 1


def test_deduplication_avoids_text_shuffle_with_few_duplicates(spark):
    deduplicated_df = drop_near_duplicates(
        create_df_with_conflicting_columns(
            spark, [(1, "a b c"), (2, "A B C"), (3, "x y z")]
        )
    )
    assert count_shuffles_with_column(deduplicated_df, "row") == 0 and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [1, 3]


def test_empty_table(spark):
    assert find_near_duplicate_groups(
        create_df_with_conflicting_columns(spark, [])
    ).isEmpty()
    assert drop_near_duplicates(create_df_with_conflicting_columns(spark, [])).isEmpty()
