"""Test SimHash connected components against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from muster.llm import queries, simhash
from muster.llm.corpus import DOCUMENTS
from muster.llm.simhash import SimHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df, to_sorted_tuples


def fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + width]), 42) for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_components(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference(width):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b\tC",
        "a b a b a b a",
        *(generate_text(rng, n) for n in range(12)),
    ]
    actual = SimHash(shingle_words=width).fingerprints(pa.array(texts)).to_numpy()
    assert actual.view(np.uint64).tolist() == [
        fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize("bucket_size", [1000, 10])
def test_near_duplicates_are_grouped_transitively(spark, bucket_size):
    rng = random.Random(2)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(8):
        words = generate_text(rng, 250).split()
        for _ in range(30):
            words[rng.randrange(250)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = brute_force_components(list(map(fingerprint, texts)), 4)
    components_df = SimHash(tile_size=5, bucket_size=bucket_size).components(
        documents(spark, texts)
    )
    assert [row[2] for row in to_sorted_tuples(components_df)] == expected
    assert 20 < len(set(expected)) < 150


@pytest.mark.parametrize(("count", "copies"), [(10**6, 1), (10**9, 5), (10**11, 15)])
def test_fingerprints_within_radius_share_a_bucket_at_any_scale(count, copies):
    masks = SimHash().bucket_masks(count)
    rng = random.Random(4)
    assert len(masks) == copies
    for _ in range(5000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_tile_pairs_are_unique_and_within_radius(spark):
    fingerprints = [((1 << num_bits) - 1, num_bits) for num_bits in (0, 4, 5, 10)]
    pairs_df = SimHash().tile_pairs(
        make_df(spark, fingerprints, "fingerprint bigint, node bigint")
    )
    node_pairs = to_sorted_tuples(
        pairs_df.selectExpr("others[0].node", "members[0].node")
    )
    assert node_pairs == [(0, 0), (0, 4), (4, 4), (4, 5), (5, 5), (10, 10)]


def test_dense_near_duplicate_cluster_reduces_to_spanning_tree():
    fingerprints = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a)], np.uint64
    )
    assert simhash._spanning_forest(fingerprints, 1000, radius=4).tolist() == [0] * len(
        fingerprints
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(3), 300)
    texts = [
        text,
        None,
        text,
        text.upper(),
        None,
        " ",
        "others",
        "no id",
        *[text] * 3000,
    ]
    df = with_colliding_columns(
        documents(spark, texts, [5, 5, 5, 7, 9, 8, 1, None, *range(10, 3010)])
    )
    deduplicated_df = SimHash().deduplicate(df.withColumnRenamed("lang", "fingerprint"))
    expected = [(1, "others"), (5, text), (8, " "), (None, "no id")]
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == expected
    assert_colliding_columns_preserved(deduplicated_df)
    assert SimHash().deduplicate(df.limit(0)).isEmpty()


def test_components_match_brute_force_on_sample_data(spark, sample_dir):
    documents = to_sorted_tuples(
        DOCUMENTS.read(spark, sample_dir).select("doc_id", "text")
    )
    fingerprints = [fingerprint(text) for _, text in documents]
    assert to_sorted_tuples(queries.simhash_components(spark, sample_dir)) == [
        (doc_id, f"{value:016x}", documents[root_index][0])
        for (doc_id, _), value, root_index in zip(
            documents, fingerprints, brute_force_components(fingerprints, 4)
        )
    ]
