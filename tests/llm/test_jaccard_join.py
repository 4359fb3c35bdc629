"""Tests for the Jaccard join and its helpers against a brute-force all-pairs comparison."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fareline.llm import jaccard_join, queries
from fareline.llm.components import connected_components
from fareline.llm.divide_skip import merge_skip
from fareline.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from fareline.llm.sql import statement
from fareline.sources.scratch import workspace
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
    collect_records,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(rows, width, similarity):
    shingles = []
    for _, text in rows:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles.append({tuple(tokens[start : start + width]) for start in starts})
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(similarity)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return Counter(
        (doc_id, len(shingles[i]), min(member_ids[i], default=None), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicates():
    """Generate variants above and below any similarity threshold, a third from one base text."""
    rng, texts = Random(5), []
    for seed, num_variants in [(0, 200), *((seed, 10) for seed in range(1, 41))]:
        for _ in range(num_variants):
            variant = words(seed, seed**2 // 8 + 1 if seed else 110)
            for _ in range(rng.randrange(4)):
                pos = rng.choice([rng.randrange(len(variant) + 1), len(variant)])
                variant[pos : pos + rng.randrange(3)] = words(
                    rng.random(), rng.randrange(3)
                )
            texts.append(
                " ".join(variant).upper() if rng.random() < 0.2 else "\n".join(variant)
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(st.lists(st.sets(st.integers(0, 25)).map(sorted), max_size=9), st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(lists, min_count):
    counts = Counter(value for values in lists for value in values)
    assert list(merge_skip(lists, min_count)) == sorted(
        p for p in counts.items() if p[1] >= min_count
    )


@pytest.mark.parametrize(
    ("width", "similarity", "per_part"),
    [(3, 0.9, 400_000), (5, 0.8, 1_000), (1, 0.5, 400_000)],
)
def test_links_and_components_match_brute_force(spark, width, similarity, per_part):
    # Sets of 100, 90, 89, 80 and 79 shingles give similarities at and just below the thresholds.
    boundary_texts = [
        " ".join(map(str, range(size + width - 1))) for size in (100, 90, 89, 80, 79)
    ]
    rows = generate_near_duplicates() + list(enumerate(boundary_texts, 1000))
    linked = link_similar_documents(
        make_documents_df(spark, rows), width, similarity, per_part
    )
    assert collect_multiset(linked, *RESULT_COLUMNS) == brute_force_jaccard_join(
        rows, width, similarity
    )


def test_components_are_unchanged_without_link_counts(spark):
    rows = generate_near_duplicates()
    grouped = link_similar_documents(
        make_documents_df(spark, rows), 5, 0.8, 400, count_links=False
    )
    assert "n_links" not in grouped.columns
    assert collect_multiset(grouped, *RESULT_COLUMNS[:3]) == Counter(
        row[:3] for row in brute_force_jaccard_join(rows, 5, 0.8)
    )


def test_large_near_duplicate_cluster_uses_few_tiles_per_document(spark, monkeypatch):
    tile_counts = []
    search_tiles = jaccard_join.search_tiles

    def search_tiles_spy(sets, routes, *args, **kwargs):
        tile_counts.extend(
            route["last"] - route["first"] + 1 for route in collect_records(routes)
        )
        return search_tiles(sets, routes, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "search_tiles", search_tiles_spy)
    docs = make_documents_df(
        spark, [(n, f"{generate_prose(0, 100)} {n}") for n in range(3000)]
    )
    grouped = link_similar_documents(docs, shingles_per_part=3000, count_links=False)
    assert collect_multiset(grouped, "component_id") == {(0,): 3000}
    assert 3000 <= sum(tile_counts) <= 3 * 3000


def test_edge_case_links_match_brute_force(odd_docs, no_docs):
    assert collect_multiset(
        link_similar_documents(odd_docs), *RESULT_COLUMNS
    ) == brute_force_jaccard_join(EDGE_CASE_ROWS, 5, 0.8)
    assert collect_records(link_similar_documents(no_docs)) == []


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    expected = set(EDGE_CASE_ROWS) - {
        (None, generate_prose("twice", 80)),
        EDGE_CASE_ROWS[-1],
    }
    assert collect_multiset(deduplicated, "doc_id", "text", "key") == {
        (*row, "theirs"): 1 for row in expected
    }


def test_connected_components_converges_quickly_on_long_chain(spark):
    edges = [*pairwise(range(300)), *pairwise(range(1000, 1005)), (2000, 2000)]
    with workspace(spark) as materialize:
        materialize_spy = Mock(side_effect=materialize)
        labels = collect_records(
            connected_components(spark.createDataFrame(edges), materialize_spy)
        )
    assert sorted(Counter(row["component"] for row in labels).values()) == [1, 5, 300]
    assert materialize_spy.call_count < 60


def test_rejects_out_of_range_similarity(no_docs):
    with pytest.raises(ValueError, match="similarity"):
        link_similar_documents(no_docs, similarity=0)


def test_similar_documents_matches_sql_on_generated_extract(spark, generated_extract):
    result = queries.similar_documents(spark, generated_extract)
    assert_matches_sql(result, statement("similar_documents"), generated_extract)
