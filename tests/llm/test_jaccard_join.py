import random
from collections import Counter
from itertools import combinations

import pytest

from fairfold.llm import jaccard_join
from fairfold.llm.components import connected_components
from fairfold.llm.jaccard_join import JaccardJoin, group_near_duplicates
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    smallest_reachable,
    make_edge_case_corpus,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


@pytest.mark.parametrize(
    "percent, width, slice_sets", [(80, 5, 256), (80, 5, 4), (55, 2, 16)]
)
def test_groups_and_pairs_match_brute_force(
    spark, monkeypatch, percent, width, slice_sets
):
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", slice_sets)
    rows = make_edge_case_corpus(slice_sets)
    doc_shingles = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(doc_shingles, key=lambda row: -row[0])
        if shingle_set
    }
    similar_pairs = {
        (
            min(min_id_by_set[a], min_id_by_set[b]),
            max(min_id_by_set[a], min_id_by_set[b]),
        )
        for a, b in combinations(min_id_by_set, 2)
        if (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
        and min_id_by_set[a] != min_id_by_set[b]
    }
    exact_duplicates = {
        (doc_id, min_id_by_set[shingle_set])
        for doc_id, shingle_set in doc_shingles
        if shingle_set and min_id_by_set[shingle_set] != doc_id
    }
    components = smallest_reachable(
        (doc_id for doc_id, _ in doc_shingles), similar_pairs | exact_duplicates
    )

    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    join = JaccardJoin(docs_df, percent / 100, width, block_bytes=60_000)
    expected = Counter(
        [
            (doc_id, len(shingle_set), components[doc_id])
            for doc_id, shingle_set in doc_shingles
        ]
        + [(None,) * 3] * 2
    )
    groups_df = group_near_duplicates(docs_df, percent / 100, width, block_bytes=60_000)
    assert (
        Counter(
            map(
                tuple,
                groups_df.select("doc_id", "n_shingles", "component_id").collect(),
            )
        )
        == expected
    )
    assert sorted(map(tuple, join.pairs().collect())) == sorted(similar_pairs)
    assert set(map(tuple, join.copies().collect())) == exact_duplicates


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    result_df = group_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).drop("text")
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 100, 1),
        (2, 80, 1),
        (3, 79, 3),
    ]


def test_prunes_candidates_for_pages_sharing_a_template(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", 16)
    tile_row_counts = []
    original_search = JaccardJoin._search

    def search_spy(join, tiles, only_spanning):
        tile_row_counts.append(tiles.count())
        return original_search(join, tiles, only_spanning)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    template = " ".join(f"t{i}" for i in range(89))
    # Jaccard similarity is 0.74 between any two pages, and 0.85 between a page and the template alone.
    rows = [
        (page, template + "".join(f" p{page}w{i}" for i in range(15)))
        for page in range(1000)
    ]
    docs_df = spark.createDataFrame(
        [*rows, (1000, template)], DOCUMENT_SCHEMA
    ).selectExpr("*", "'mine' AS size")
    assert (
        group_near_duplicates(docs_df)
        .filter("component_id = 0 AND size = 'mine'")
        .count()
        == 1001
    )
    assert sum(tile_row_counts) < 6 * 1001


def test_empty_input_returns_no_groups(spark):
    assert (
        group_near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect()
        == []
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(1000), 60)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(2000, 2300))]
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert dict(result_df.collect()) == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
