"""Data profiling: summary statistics computed before modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairfold.functions.columns import column, named_exprs, quoted
from fairfold.functions.formulas import nan_to_null
from fairfold.operators.cleaning import normalize_missing
from fairfold.operators.lookup import LookupTable
from fairfold.operators.ordering import locate, number_rows, with_running_totals
from fairfold.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SKETCH_ACCURACY = 10_000
# Input control bounds extend past the observed minimum and maximum by this fraction of the range.
CONTROL_PADDING = 0.12


def stack_columns(
    df: DataFrame, columns: Sequence[str], sql_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature_name`` and ``value`` rows, keeping the ``by`` columns."""
    cast_exprs = (
        f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}" for name in columns
    )
    return df.selectExpr(*map(quoted, by), *cast_exprs).unpivot(
        list(by), None, "feature_name", "value"
    )


def class_balance(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``share`` per class, excluding rows with a null label."""
    counts_df = (
        df.filter(column(label_col).isNotNull())
        .groupBy(*by, label_col)
        .agg(*named_exprs(n_rows="count(*)"))
    )
    return counts_df.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))
    )


def class_baselines(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each class's prior, majority-class flag and balanced class weight."""
    group_window = Window.partitionBy(*by)
    return class_balance(df, label_col, by).select(
        *by,
        label_col,
        *named_exprs(class_rows="n_rows", class_prior="share"),
        (
            F.row_number().over(group_window.orderBy(F.desc("n_rows"), label_col)) == 1
        ).alias("is_majority"),
        (F.avg("n_rows").over(group_window) / F.col("n_rows")).alias("balanced_weight"),
    )


def first_per_group(df: DataFrame, order_col: str, by: Sequence[str]) -> DataFrame:
    """Return the row with the smallest ``order_col`` in each group."""
    non_key_cols = [quoted(name) for name in df.columns if name not in by]
    return (
        df.groupBy(*by)
        .agg(F.min_by(F.struct(*non_key_cols), order_col).alias("_first"))
        .select(*by, "_first.*")
    )


def count_missing_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the number of null or NaN values in each column, along with the total row count."""
    counts_df = normalize_missing(df).selectExpr(
        "count(*) AS _n_rows",
        *(f"count_if({quoted(name)} IS NULL) AS {quoted(name)}" for name in columns),
    )
    unpivoted_df = counts_df.unpivot("_n_rows", None, "column_name", "missing_count")
    return unpivoted_df.selectExpr("column_name", "missing_count", "_n_rows AS n_rows")


def token_counts(df: DataFrame, token: str) -> DataFrame:
    """Return the string columns with at least one value equal to ``token``, ranked by ``token_count``."""
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    count_structs = [
        F.struct(
            (-F.count_if(column(name) == token)).alias("negated"),
            F.lit(name).alias("name"),
        )
        for name in string_cols
    ]
    return (
        df.agg(F.sort_array(F.array(*count_structs)).alias("counts"))
        .selectExpr("posexplode(counts)")
        .selectExpr(
            "col.name AS column_name", "-col.negated AS token_count", "pos + 1 AS place"
        )
        .filter("token_count > 0")
    )


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, numbered from 1 in code point order."""
    levels_df = (
        stack_columns(df, columns, "string").filter("value IS NOT NULL").distinct()
    )
    return number_rows(levels_df, ["value"], ["feature_name"]).selectExpr(
        "feature_name", "value AS level_text", "int(rank_no) AS level_no"
    )


def describe(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max, exact interpolated quartiles and ``n_missing``.

    Duplicate values are pre-aggregated before the shuffle and ranked in slices, so no task holds a whole column,
    as it would with the built-in exact ``percentile``.
    """
    value_counts_df = df.groupBy(
        *by, *named_exprs(_value=nan_to_null(f"double({quoted(value_col)})"))
    ).agg(*named_exprs(copies="count(*)"))
    sums = {"values": "if(_value IS NULL, 0, copies)", "amount": "_value * copies"}
    cumulative_df = with_running_totals(value_counts_df, ["_value"], sums, by)

    def value_at_sql(position: str) -> str:
        return f"min(_value) FILTER (WHERE values_so_far > {position})"

    def quantile_sql(probability: float) -> str:
        position = f"{probability}D * (values_total - 1)"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    squared_deviations = (
        "sum(copies * pow(_value - try_divide(amount_total, values_total), 2))"
    )
    is_constant = "min(_value) = max(_value)"
    return cumulative_df.groupBy(*by).agg(
        *named_exprs(
            n_rows="coalesce(max(values_total), 0)",
            mean_value=f"if({is_constant}, min(_value), try_divide(max(amount_total), max(values_total)))",
            std_value=f"sqrt(try_divide(if({is_constant}, 0, {squared_deviations}), max(values_total) - 1))",
            min_value="min(_value)",
            **{
                name: quantile_sql(probability)
                for name, probability in QUARTILES.items()
            },
            max_value="max(_value)",
            n_missing="coalesce(sum(copies) FILTER (WHERE _value IS NULL), 0)",
        )
    )


def numeric_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's observed range and exact median, with padded bounds for input controls."""
    padding = f"{CONTROL_PADDING}D * (max_value - min_value)"
    return describe(
        stack_columns(df, columns, "double"), "value", ["feature_name"]
    ).select(
        "feature_name",
        *named_exprs(
            observed_min="min_value",
            observed_median="q50",
            observed_max="max_value",
            control_min=f"min_value - {padding}",
            control_max=f"max_value + {padding}",
        ),
    )


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count, min and max and approximate quartiles, in one pass without sorting."""
    probabilities = ", ".join(map(str, QUARTILES.values()))

    def summary_sql(name: str) -> str:
        value = nan_to_null(f"double({quoted(name)})")
        return f"""struct(
            count({value}) AS n_values, min({value}) AS min_value, max({value}) AS max_value,
            approx_percentile({value}, array({probabilities}), {SKETCH_ACCURACY}) AS quartiles) AS {quoted(name)}"""

    return (
        df.selectExpr(*map(summary_sql, columns))
        .unpivot([], None, "column_name", "summary")
        .selectExpr(
            "column_name",
            "summary.n_values",
            "summary.min_value",
            *(
                f"summary.quartiles[{position}] AS {name}"
                for position, name in enumerate(QUARTILES)
            ),
            "summary.max_value",
        )
    )


def histogram(
    df: DataFrame, value_col: str, by: Sequence[str] = (), n_bins: int = 18
) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, including empty bins.

    Every bin but the last excludes its upper edge. A constant column gets a range of width 1 centred on its value.
    """
    if n_bins < 1:
        raise ValueError("at least one bin is needed")
    values_df = materialize(
        df.select(
            *by, *named_exprs(_value=nan_to_null(f"double({quoted(value_col)})"))
        ).filter("_value IS NOT NULL")
    )
    padding = "if(min(_value) = max(_value), 0.5D, 0D)"
    edge_sql = f"if(i = {n_bins}, high, low + i * ((high - low) / {n_bins}))"
    bin_edges = LookupTable(
        values_df.groupBy(*by)
        .agg(
            *named_exprs(
                low=f"min(_value) - {padding}", high=f"max(_value) + {padding}"
            )
        )
        .filter("low IS NOT NULL")
        .select(
            *by,
            *named_exprs(edges=f"transform(sequence(0, {n_bins}), i -> {edge_sql})"),
        ),
        by,
    )
    binned_df = locate(
        bin_edges.attach(values_df), "_value", "edges", n_bins + 1, "passed"
    ).select(*by, *named_exprs(bin_no=f"least(passed, {n_bins})", n_rows="1L"))
    all_bins_df = bin_edges.table.select(
        *by, *named_exprs(bin_no=f"explode(sequence(1, {n_bins}))", n_rows="0L")
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy(*by, "bin_no")
        .agg(*named_exprs(n_rows="sum(n_rows)"))
    )
    return bin_edges.attach(counts_df).select(
        *by,
        "bin_no",
        *named_exprs(lower_edge="edges[bin_no - 1]", upper_edge="edges[bin_no]"),
        "n_rows",
    )
