"""Tests for MinHash sketches and near-duplicate grouping, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_distinct_words,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tillhouse.llm import near_dedup, sketches
from tillhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_fills_all_bins_and_estimates_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**64, (100, size), np.uint64)
    subset_size = size * 4 // 5
    full_sigs = sketches.compute_minhash_signatures(
        elements.ravel(), np.full(100, size), 288
    )
    subset_sigs = sketches.compute_minhash_signatures(
        elements[:, :subset_size].ravel(), np.full(100, subset_size), 288
    )

    similarity = (full_sigs == subset_sigs).mean(axis=1)
    assert (subset_sigs != sketches.EMPTY_BIN).all()
    assert similarity.mean() == pytest.approx(0.8, abs=0.01) and similarity.std() < 0.03
    assert (
        (
            sketches.compute_band_keys(full_sigs, 48)
            == sketches.compute_band_keys(subset_sigs, 48)
        )
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingle_counts_match_shingle_set_sizes(width):
    texts = [
        "",
        " \v",
        "a",
        "A a a\ta a a",
        "É é b c",
        "a b a b a b a",
        generate_text(1, 400),
    ]
    _, sizes = sketches.hash_shingles(pa.array(texts), width)
    assert sizes.tolist() == [len(sketches.shingle_set(text, width)) for text in texts]


def test_intersection_counts_match_set_intersections(monkeypatch):
    monkeypatch.setattr(sketches, "COLUMNS_AT_ONCE", 7)
    texts = [generate_text(i, 10 * i, vocabulary=30) for i in range(12)]
    counts = sketches.count_intersections(
        *sketches.hash_shingles(pa.array(texts), 2), np.array([11])
    )
    *others, last = (sketches.shingle_set(text, 2) for text in texts)
    assert counts[0, :-1].tolist() == [len(last & other) for other in others]


def test_components_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(5)
    texts = [
        generate_text(seed, size) for seed, size in enumerate([1, 6, 30, 60, 60, 200])
    ]
    for _ in range(300):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 1 + len(words) // 15)):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        texts.append(" ".join(words))
    rng.shuffle(texts)

    shingle_sets = [sketches.shingle_set(text, 2) for text in texts]
    components = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]

    groups_df = find_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), SimilarityConfig(2)
    )
    assert values(groups_df) == [
        (i, len(shingle_sets[i]), components[i], i == components[i])
        for i in range(len(texts))
    ]
    assert 20 < len(set(components)) < 200


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    # The eight- and nine-word texts match at exactly 4/5 shingles. The ten-word text joins
    # their component only transitively, through the nine-word text.
    rows = [
        (doc_id, make_distinct_words("w", size))
        for doc_id, size in enumerate([7, 8, 10, 9])
    ]
    rows += [(5, "Without  ANY id"), (6, "without any id"), (7, "")]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    groups_df = find_near_duplicates(docs_df)

    duplicate_of = {2: 1, 3: 1, 6: 5}
    expected = [
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
        for doc_id, _ in rows + EDGE_CASE_ROWS
    ]
    assert values(groups_df, "doc_id", "component_id", "kept") == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs_df, groups_df)
    expected_deduped = {
        row for row in rows + EDGE_CASE_ROWS if row[0] not in duplicate_of
    }
    assert values(deduped_df, "doc_id", "text") == sort_rows(expected_deduped)
    assert deduped_df.columns == docs_df.columns


def test_large_component_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verified = near_dedup._verified
    pair_counts = []

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", verified_spy)
    rows = [
        (doc_id, f"{make_distinct_words('w', 60)} own{doc_id // 2}")
        for doc_id in range(3000)
    ]
    groups_df = find_near_duplicates(make_documents_df(spark, rows))
    assert set(values(groups_df, "component_id")) == {(0,)} and sum(
        pair_counts
    ) < 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert values(find_near_duplicates(make_documents_df(spark, []))) == []
