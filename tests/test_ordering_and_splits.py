import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fairfold.errors import TooLargeError
from fairfold.operators import ordering, splits
from fairfold.operators.lookup import LookupTable, collect_bounded, create_local_df
from fairfold.plans import species
from fairfold.sources.scratch import materialize
from tests.support import assert_same_rows


@pytest.fixture(params=["one slice", "many slices"])
def either_size(request):
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("either_size")
def test_running_totals_match_window_function(spark):
    df = spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('é', id % 11) END AS `the.group`",
        "element_at(array(double('NaN'), NULL, -0.0D, 0D, double('-Infinity'), 1.5D), int(id * id % 6) + 1) AS value",
    )
    actual = ordering.with_running_totals(
        df, ["value", "id"], {"ids": "id"}, ["the.group"]
    )
    window = "PARTITION BY `the.group`"
    expected = df.selectExpr(
        "id", f"sum(id) OVER ({window} ORDER BY value, id)", f"sum(id) OVER ({window})"
    )
    assert_same_rows(actual.select("id", "ids_so_far", "ids_total"), expected)


@pytest.mark.usefixtures("either_size")
def test_number_rows_handles_empty_input(spark):
    assert ordering.number_rows(spark.range(0), ["id"]).collect() == []


def test_tied_sort_keys_are_balanced_across_range_slices(spark):
    tied_df = materialize(spark.range(20_000).selectExpr("id", "0.5D AS score"))
    sizes = [
        row["count"]
        for row in ordering._assign_range_slices(tied_df, ["-score", "id"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert len(sizes) == 16 and max(sizes) < 3 * 20_000 / 16


@pytest.mark.usefixtures("either_size")
def test_lookup_join_handles_skewed_and_null_keys(spark):
    df = spark.range(90).selectExpr("id", "nullif(if(id < 60, 1, id % 4), 3) AS code")
    lookup_df = create_local_df(
        spark, [(1, "one"), (2, "two"), (None, "none")], "code bigint, name string"
    )
    joined_df = LookupTable(lookup_df, ["code"]).attach(df, "left")
    assert joined_df.columns == ["id", "code", "name"]
    assert Counter(row.name for row in joined_df.collect()) == {
        "one": 68,
        "two": 7,
        "none": 7,
        None: 8,
    }


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(11), "classes", limit=10)


def test_expanding_window_folds_train_on_all_preceding_rows(spark):
    df = spark.range(27).selectExpr(
        "id AS row_pos", "id div 5 AS file", "id % 5 * 7 AS line"
    )
    split = splits.split_in_order(df, ["file", "line"], min_train_rows=8)
    assert (split.early.count(), split.late.count(), split.fold_starts) == (
        20,
        7,
        (8, 11, 14, 17),
    )
    training, validation = (
        fold_df.toPandas().groupby("fit_no").row_pos.agg(sorted)
        for fold_df in (split.fold_training(), split.fold_validation())
    )
    assert (training[1], validation[1]) == (list(range(8)), [8, 9, 10])
    assert (training[4], validation[4]) == (list(range(17)), [17, 18, 19])


@pytest.mark.parametrize(
    "n_rows, design",
    [
        (1, {}),
        (9, {}),
        (14, {"min_train_rows": 7}),
        (40, {"train_fraction": 1.0}),
        (40, {"n_folds": 0}),
    ],
)
def test_ordered_split_rejects_empty_splits(spark, n_rows, design):
    with pytest.raises(ValueError):
        splits.split_in_order(spark.range(n_rows), ["id"], **design)


@pytest.mark.parametrize("design", [{"n_folds": 1}, {"n_repeats": 0}])
def test_stratified_folds_rejects_too_few_folds_or_repeats(spark, design):
    with pytest.raises(ValueError):
        splits.stratified_folds(
            spark.range(20).selectExpr("id", "id % 2 AS label"), "id", "label", **design
        )


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(101).selectExpr(
        "id", "if(id = 0, 'lone', if(id % 4 = 0, 'a', 'b')) AS label"
    )

    def collect_holdout(input_df, seed):
        return sorted(
            splits.stratified_holdout(input_df, "id", "label", seed=seed).collect()
        )

    assert (
        collect_holdout(df, 1)
        == collect_holdout(df.repartition(7), 1)
        != collect_holdout(df, 2)
    )


def test_repeated_folds_are_balanced_and_independent(spark, data_dir):
    rows = species.stratified_kfold(spark, data_dir).toPandas()
    for _, repeat in rows.groupby("repeat_no"):
        counts = pd.crosstab(repeat.species, repeat.fold_no)
        assert list(counts) == [1, 2, 3, 4, 5]
        assert (
            np.ptp(counts.to_numpy(), axis=1).max() <= 1 and np.ptp(counts.sum()) <= 1
        )
        assert (repeat.class_rows == repeat.species.map(counts.sum(axis=1))).all()
    folds = rows.pivot(index="specimen_id", columns="repeat_no", values="fold_no")
    assert (folds[1] == folds[2]).mean() == pytest.approx(0.2, abs=0.04)
