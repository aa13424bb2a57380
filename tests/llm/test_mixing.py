import math
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from fairfold.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpora import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 20000 THEN 'web' WHEN id < 25000 THEN NULL WHEN id < 25010 THEN 'rare' ELSE 'unwanted' END"
    return with_conflicting_columns(
        spark.range(26_000).selectExpr(
            "id AS doc_id", "'word' AS text", f"{source_expr} AS source"
        )
    )


def test_poisson_sampling_matches_source_weights(docs):
    rates = compute_sampling_rates(
        docs, {"web": 1, None: 1, "rare": 2, "absent": 5}, budget=160_000
    )
    assert dict(rates.select("source", "rate").collect()) == {
        "web": 0.5,
        None: 2,
        "rare": 2000,
        "unwanted": 0,
    }
    mixed = (
        mix_sources(docs, rates)
        .select("doc_id", "source", "copy_no", "shuffle_key")
        .collect()
    )
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 1e4, None: 1e4, "rare": 2e4}, rel=0.04
    )
    assert len({(row.doc_id, row.copy_no) for row in mixed}) == len(mixed)

    frequencies = Counter(
        Counter(row.doc_id for row in mixed if row.source is None).values()
    )
    for n_copies in range(1, 7):
        expected = 5000 * math.exp(-2) * 2**n_copies / math.factorial(n_copies)
        assert abs(frequencies[n_copies] - expected) < 4 * math.sqrt(expected)

    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(row.source == "rare" for row in mixed[:1000]) == pytest.approx(
        500, abs=70
    )


def test_mix_is_deterministic_per_seed_and_uses_no_python_udfs(docs):
    mixed = mix_sources(docs).select("doc_id")
    assert (
        mixed.collect() == mix_sources(docs.repartition(7)).select("doc_id").collect()
    )
    assert mixed.collect() != mix_sources(docs, seed=1).select("doc_id").collect()
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "x" * 900_000, "a"),
        (2, None, "a"),
        (None, "", "a"),
        *[(3, "y" * 50_000, None)] * 2,
        (4, None, "b"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'mine' AS row", "'mine' AS copy_no"
    )
    rates = compute_sampling_rates(docs, budget=2e7)
    assert dict(rates.select("source", "target_share").collect()) == pytest.approx(
        {"a": 0.75, None: 0.25, "b": 0}
    )
    mixed = mix_sources(docs, rates)
    assert set(
        map(tuple, mixed.select("doc_id", "text", "source").distinct().collect())
    ) == set(rows[:-1])
    assert mixed.columns == [
        "doc_id",
        "text",
        "source",
        "row",
        "copy_no",
        "shuffle_key",
    ]
    assert mix_sources(docs.where("false")).collect() == []


def test_mix_matches_reference_poisson_inverse_transform_sampling(spark):
    def xxhash64(*values: int | str) -> int:
        state = 42
        for value in values:
            state = xxh64_intdigest(
                (
                    value
                    if isinstance(value, str)
                    else (value % 2**64).to_bytes(8, "little")
                ),
                state,
            )
        return state

    rates, expected = {"a": 0.4, "b": 3.5}, []
    rows = [(doc_id, f"text {doc_id}", "ab"[doc_id % 2]) for doc_id in range(400)]
    for doc_id, text, source in rows:
        draw = (xxhash64(7, "copies", xxhash64(doc_id, text), 0) >> 11) / 2**53
        n_copies = 0
        while (
            draw := draw
            - math.exp(-rates[source])
            * rates[source] ** n_copies
            / math.factorial(n_copies)
        ) >= 0:
            expected.append(
                (
                    xxhash64(7, "order", xxhash64(doc_id, text), n_copies) ^ 2**63,
                    doc_id,
                    n_copies,
                )
            )
            n_copies += 1
    mixed = mix_sources(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        spark.createDataFrame(rates.items(), ["source", "rate"]),
        7,
    )
    assert mixed.select("doc_id", "copy_no").collect() == [
        row[1:] for row in sorted(expected)
    ]


def test_duplicate_rows_reach_target_count_and_are_shuffled_uniformly(spark):
    docs = spark.range(2000).selectExpr(
        "greatest(id, 999) AS doc_id", "'word' AS text", "string(id < 1000) AS source"
    )
    for seed in (1, 2):
        mixed = mix_sources(
            docs.selectExpr("*", "map(1, 2) AS identity"), seed=seed
        ).collect()
        positions = [pos for pos, row in enumerate(mixed) if row.source == "true"]
        assert len(positions) == pytest.approx(1000, abs=120) and len(
            {row.shuffle_key for row in mixed}
        ) == len(mixed)
        assert sum(pos < 400 for pos in positions) == pytest.approx(
            200, abs=45
        ) and mixed[0].identity == {1: 2}
