"""Feature encoders fitted on training rows only, for all fits of a study at once.

Each fit, such as a fold, is identified by a small non-negative integer. Training rows either list their fits in
``fit_nos`` or have a single ``fit_no``; rows to be encoded always have a single ``fit_no``. All statistics are computed
per fit, so a fit's evaluation data cannot leak into its imputation values, scaling or category levels.

Encoded rows have ``numeric_values`` and ``indicators``. The latter has one entry per categorical feature: the
zero-based index of its active one-hot indicator across all features' sorted levels, or -1 for a level that
the fit did not see in training.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.errors import LeakageError
from fairfold.functions.columns import named_exprs, lookup_by_fit, quoted
from fairfold.functions.formulas import nan_to_null
from fairfold.operators.cleaning import require_columns
from fairfold.operators.fit_codes import (
    NULL_LEVEL_KEY,
    FitCode,
    FitCodes,
    explode_fit_nos,
)
from fairfold.operators.lookup import LookupTable, collect_bounded, create_local_df
from fairfold.operators.ordering import number_rows, with_running_totals
from fairfold.operators.profiling import stack_columns
from fairfold.operators.scaling import Scaler
from fairfold.session import run_concurrently
from fairfold.sources.results import Run
from fairfold.sources.scratch import scratch_scope

ENCODED_COLUMNS = ("numeric_values", "indicators")
# Features with at most this many levels are encoded with a map literal; higher-cardinality features use a join.
MAX_INLINE_LEVELS = 256
# Maximum number of level keys, across all fits, to collect and send to tasks. Above this, encoding uses joins.
MAX_CODED_LEVELS = 2**20

NUMERIC_FIELDS = "fill_number double, scaler_mean double, scaler_scale double"
LEVEL_FIELDS = "fill_level string, level_count int"


@dataclass(frozen=True)
class FeatureRoles:
    """A model's numeric and categorical feature columns. ``excluded`` columns leak the target and are rejected."""

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    excluded: Sequence[str] = ()

    def __post_init__(self) -> None:
        leaking_cols = sorted(set(self.columns) & set(self.excluded))
        if leaking_cols:
            raise LeakageError(
                f"these columns leak the answer and cannot be features: {', '.join(leaking_cols)}"
            )
        if not self.columns or len(set(self.columns)) < len(self.columns):
            raise ValueError(
                "at least one feature is needed, and each may be named only once"
            )

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def admit_leak(self, name: str) -> "FeatureRoles":
        """Return a copy that uses an excluded column as a numeric feature, to measure its target leakage."""
        still_excluded = tuple(
            col_name for col_name in self.excluded if col_name != name
        )
        return replace(self, numeric=(*self.numeric, name), excluded=still_excluded)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its role: 'numeric', 'categorical' or 'excluded'."""
        records = [
            (name, role) for role, names in asdict(self).items() for name in names
        ]
        return create_local_df(spark, records, "feature_name string, role string")

    def stored_columns(self) -> list[Column]:
        """Return the features in the fit-independent storage format of :mod:`fairfold.operators.fit_codes`."""
        numbers = (
            f"nvl(double({quoted(name)}), double('nan'))" for name in self.numeric
        )
        keys = (
            _level_key(f"x'{name.encode().hex()}'", f"string({quoted(name)})")
            for name in self.categorical
        )
        return _stored_columns(
            f"array({', '.join(numbers)})", f"array({', '.join(keys)})"
        )

    def fit(self, train_df: DataFrame) -> "ColumnEncoder":
        """Compute medians, scaling parameters, most frequent levels and level lists per fit."""
        require_columns(train_df, self.columns, "the training table")
        train_df = with_fit_nos(train_df)
        numeric_stats, (level_stats, levels_df) = run_concurrently(
            train_df.sparkSession,
            lambda: (
                _compute_numeric_stats(train_df, self.numeric) if self.numeric else []
            ),
            lambda: (
                _compute_level_stats(train_df, self.categorical)
                if self.categorical
                else ([], None)
            ),
        )
        return ColumnEncoder(self, [*numeric_stats, *level_stats], levels_df)


class ColumnEncoder:
    """Imputes and standardizes numeric columns, and imputes and one-hot encodes categorical columns."""

    def __init__(
        self, roles: FeatureRoles, statistics: list[dict], levels: DataFrame | None
    ):
        self.roles = roles
        self.levels = levels
        self.statistics = {
            (entry["fit_no"], entry["feature_name"]): entry for entry in statistics
        }
        self.level_counts: dict[int, list[int]] = {}
        for fit_no in sorted({entry["fit_no"] for entry in statistics}):
            counts = self.level_counts[fit_no] = []
            for entry in self.entries(fit_no, roles.categorical):
                entry["first_indicator"] = sum(counts)
                counts.append(entry["level_count"])
        self.widths = {
            fit_no: len(roles.numeric) + sum(counts)
            for fit_no, counts in self.level_counts.items()
        }

    def entries(self, fit_no: int, names: Sequence[str]) -> list[dict]:
        """Return one fit's statistics for the given features."""
        return [self.statistics[fit_no, name] for name in names]

    def statistics_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per fit and feature. Columns that do not apply to the feature's type are null."""
        schema = f"fit_no int, feature_name string, {NUMERIC_FIELDS}, {LEVEL_FIELDS}"
        fields = [field_ddl.split()[0] for field_ddl in schema.split(",")]
        return create_local_df(
            spark,
            [
                [entry.get(name) for name in fields]
                for entry in self.statistics.values()
            ],
            schema,
        )

    def level_lists(self, fit_no: int) -> list[list[str]]:
        """Return the sorted levels of each categorical feature for one fit."""
        levels_per_feature = []
        for entry in self.entries(fit_no, self.roles.categorical):
            levels = entry["inline"]
            if len(levels) < entry["level_count"]:
                levels_df = self._levels_of(entry["feature_name"]).filter(
                    F.col("fit_no") == fit_no
                )
                levels = [
                    row["_level"]
                    for row in collect_bounded(levels_df, "levels in one feature")
                ]
            levels_per_feature.append(sorted(levels))
        return levels_per_feature

    def fill(self, rows: DataFrame) -> DataFrame:
        """Impute missing values without encoding. With no fitted value, numbers become 0 and categories stay null."""

        def lookup_stat(name: str, field: str, sql_type: str) -> Column:
            return lookup_by_fit(
                {
                    fit_no: self.statistics[fit_no, name][field]
                    for fit_no in self.widths
                },
                sql_type,
            )

        numeric_cols = {
            name: F.coalesce(
                F.expr(nan_to_null(quoted(name))),
                lookup_stat(name, "fill_number", "double"),
                F.lit(0.0),
            )
            for name in self.roles.numeric
        }
        categorical_cols = {
            name: F.coalesce(
                F.expr(f"string({quoted(name)})"),
                lookup_stat(name, "fill_level", "string"),
            )
            for name in self.roles.categorical
        }
        return rows.withColumns(numeric_cols | categorical_cols)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``numeric_values`` and ``indicators``, using the statistics for each row's ``fit_no``."""
        require_columns(rows, self.roles.columns)
        numeric = self.roles.numeric
        categorical = self.roles.categorical
        level_fields = f"{LEVEL_FIELDS}, first_indicator int, inline map<string, int>"
        enriched_df = rows.withColumns(
            {
                "_numbers": self._per_fit(numeric, NUMERIC_FIELDS),
                "_texts": self._per_fit(categorical, level_fields),
            }
        )
        level_structs = []
        for position, name in enumerate(categorical):
            level = f"coalesce(string({quoted(name)}), _texts[{position}].fill_level)"
            joined_no = "int(NULL)"
            if any(
                self.statistics[fit_no, name]["level_count"] > MAX_INLINE_LEVELS
                for fit_no in self.widths
            ):
                joined_no = f"_level_no_{position}"
                lookup = LookupTable(
                    self._levels_of(name).withColumnRenamed("level_no", joined_no),
                    ["fit_no", "_level"],
                )
                enriched_df = lookup.attach(
                    enriched_df.withColumn("_level", F.expr(level)), "left"
                )
            level_structs.append(f"struct({level} AS level, {joined_no} AS joined_no)")

        numeric_sql = ", ".join(f"double({quoted(name)})" for name in numeric)
        return enriched_df.selectExpr(
            *map(quoted, rows.columns),
            f"""zip_with(CAST(array({numeric_sql}) AS array<double>), _numbers, (x, s) ->
                (coalesce({nan_to_null('x')}, s.fill_number) - s.scaler_mean) / s.scaler_scale
            ) AS numeric_values""",
            f"""zip_with(CAST(array({', '.join(level_structs)}) AS array<struct<level string, joined_no int>>), _texts,
                (x, s) -> coalesce(s.first_indicator + coalesce(x.joined_no, s.inline[x.level]), -1)
            ) AS indicators""",
        )

    def codes(self) -> FitCodes | None:
        """Return the parameters tasks need to encode :meth:`FeatureRoles.stored_columns` as :meth:`transform` would.

        Return None if there are too many levels to send to tasks; callers must then use the join-based :meth:`transform`.
        """
        if sum(map(sum, self.level_counts.values())) > MAX_CODED_LEVELS:
            return None
        if self.levels is not None:
            level_key = _level_key("feature_name", "level_text")
            levels = self.levels.selectExpr(
                "fit_no", "feature_name", "level_no", f"{level_key} AS key"
            ).toArrow()

        def build_fit_code(fit_no: int) -> FitCode:
            num_stats = self.entries(fit_no, self.roles.numeric)
            cat_stats = self.entries(fit_no, self.roles.categorical)
            scaling = (
                [entry[name] for entry in num_stats]
                for name in ("fill_number", "scaler_mean", "scaler_scale")
            )
            if not cat_stats:
                return FitCode(*map(np.array, scaling))
            fit_levels = levels.filter(pc.equal(levels["fit_no"], fit_no)).sort_by(
                "key"
            )
            keys = fit_levels["key"].to_numpy()
            offsets = {
                entry["feature_name"]: entry["first_indicator"] for entry in cat_stats
            }
            if len(np.union1d(keys, [NULL_LEVEL_KEY])) <= len(keys):
                raise ValueError(
                    "two levels have the same 64-bit hash; give one of the features another name"
                )
            indicators = fit_levels["level_no"].to_numpy() + [
                offsets[name] for name in fit_levels["feature_name"].to_pylist()
            ]
            fills = [
                (
                    entry["first_indicator"] + entry["fill_no"]
                    if entry["level_count"]
                    else -1
                )
                for entry in cat_stats
            ]
            return FitCode(
                *map(np.array, scaling),
                keys,
                indicators.astype(np.int32),
                np.array(fills),
            )

        return FitCodes({fit_no: build_fit_code(fit_no) for fit_no in self.widths})

    def save(self, run: Run) -> None:
        run.write_json(
            "encoder.json",
            {"roles": asdict(self.roles), "statistics": list(self.statistics.values())},
        )
        if self.levels is not None:
            run.write("levels", self.levels)

    @classmethod
    def load(cls, run: Run) -> "ColumnEncoder":
        saved = run.read_json("encoder.json")
        roles = FeatureRoles(
            **{role: tuple(names) for role, names in saved["roles"].items()}
        )
        return cls(
            roles,
            saved["statistics"],
            run.read("levels") if roles.categorical else None,
        )

    def _per_fit(self, names: Sequence[str], fields: str) -> Column:
        return lookup_by_fit(
            {fit_no: self.entries(fit_no, names) for fit_no in self.widths},
            f"array<struct<{fields}>>",
        )

    def _levels_of(self, name: str) -> DataFrame:
        return self.levels.filter(F.col("feature_name") == name).selectExpr(
            "fit_no", "level_text AS _level", "level_no"
        )


@dataclass(frozen=True)
class VectorFeatures:
    """Features supplied as a single ``array<double>`` column with no missing values."""

    column: str = "features"
    standardize: bool = False

    @property
    def columns(self) -> list[str]:
        return [self.column]

    def stored_columns(self) -> list[Column]:
        return _stored_columns(quoted(self.column), "array()")

    def fit(self, train_df: DataFrame) -> "VectorEncoder":
        require_columns(train_df, self.columns, "the training table")
        train_df = explode_fit_nos(with_fit_nos(train_df))
        widths_df = train_df.groupBy("fit_no").agg(F.max(F.size(quoted(self.column))))
        widths, scaler = run_concurrently(
            train_df.sparkSession,
            lambda: dict(collect_bounded(widths_df, "fits")),
            lambda: (
                Scaler.fit(train_df, self.column, ["fit_no"])
                if self.standardize
                else None
            ),
        )
        return VectorEncoder(self, widths, scaler)


@dataclass(frozen=True)
class VectorEncoder:
    """Passes an array column through as ``numeric_values``, optionally standardized per fit."""

    roles: VectorFeatures
    widths: dict[int, int]
    scaler: Scaler | None

    @property
    def level_counts(self) -> dict[int, list[int]]:
        return {fit_no: [] for fit_no in self.widths}

    def transform(self, rows: DataFrame) -> DataFrame:
        if self.scaler:
            encoded_df = self.scaler.transform(
                rows, self.roles.column, "numeric_values"
            )
        else:
            encoded_df = rows.selectExpr(
                "*",
                f"CAST({quoted(self.roles.column)} AS array<double>) AS numeric_values",
            )
        return encoded_df.selectExpr("*", "CAST(array() AS array<int>) AS indicators")

    def codes(self) -> FitCodes:
        if not self.scaler:
            return FitCodes(dict.fromkeys(self.widths, FitCode()))
        statistics = collect_bounded(self.scaler.statistics, "fits")
        return FitCodes(
            {
                row.fit_no: FitCode(np.nan, *map(np.array, zip(*row.scaling)))
                for row in statistics
            }
        )

    def save(self, run: Run) -> None:
        run.write_json(
            "encoder.json",
            {"roles": asdict(self.roles), "widths": list(self.widths.items())},
        )
        if self.scaler:
            run.write("scaling", self.scaler.statistics)

    @classmethod
    def load(cls, run: Run) -> "VectorEncoder":
        saved = run.read_json("encoder.json")
        roles = VectorFeatures(**saved["roles"])
        return cls(
            roles,
            dict(saved["widths"]),
            Scaler(run.read("scaling"), ["fit_no"]) if roles.standardize else None,
        )


def with_fit_nos(rows: DataFrame) -> DataFrame:
    """Ensure a ``fit_nos`` array column exists, deriving it from ``fit_no`` or defaulting to fit 0."""
    if "fit_nos" in rows.columns:
        return rows
    return rows.selectExpr(
        "*", f"array(int({'fit_no' if 'fit_no' in rows.columns else 0})) AS fit_nos"
    ).drop("fit_no")


def _stored_columns(numbers: str, level_keys: str) -> list[Column]:
    return named_exprs(
        numbers=f"CAST({numbers} AS array<double>)",
        level_keys=f"CAST({level_keys} AS array<bigint>)",
    )


def _level_key(feature_name: str, level: str) -> str:
    return f"nvl2({level}, xxhash64({feature_name}, {level}), {NULL_LEVEL_KEY})"


def _compute_numeric_stats(train_df: DataFrame, names: Sequence[str]) -> list[dict]:
    """Compute the imputation value (median) and scaling parameters per fit and feature.

    Each feature's distinct values are materialized and sorted once, with a running count per fit. The mean and variance
    after imputation are derived from the non-missing values and the missing count, so a single pass is enough.
    """
    fit_nos = [
        no
        for (no,) in collect_bounded(
            train_df.select(F.explode("fit_nos")).distinct(), "fits"
        )
    ]
    if not fit_nos:
        return []
    stacked_df = stack_columns(train_df, names, "double", ["fit_nos"])
    counts_df = stacked_df.groupBy(
        "feature_name", "fit_nos", *named_exprs(x=nan_to_null("value"))
    ).agg(*named_exprs(rows="count(*)"))
    count_exprs = {no: f"if(array_contains(fit_nos, {no}), rows, 0)" for no in fit_nos}
    sum_exprs = {f"n_{no}": f"nvl2(x, {count}, 0)" for no, count in count_exprs.items()}
    sum_exprs |= {
        f"sum_{no}": f"if({count} > 0, x * rows, 0)"
        for no, count in count_exprs.items()
    }
    stack_args = ", ".join(
        f"{no}, {count}, n_{no}_so_far, n_{no}_total, sum_{no}_total"
        for no, count in count_exprs.items()
    )
    median_low, median_high = (
        f"min(x) FILTER (WHERE so_far > {round_fn}((n - 1) / 2))"
        for round_fn in ("floor", "ceil")
    )
    missing_rate = "(n_missing / (n_rows + n_missing))"
    variance = f"squares / (n_rows + n_missing) + pow(median - mean, 2) * {missing_rate} * (1 - {missing_rate})"
    with scratch_scope(train_df.sparkSession):
        stats_df = (
            with_running_totals(
                counts_df, ["x", "fit_nos"], sum_exprs, ["feature_name"]
            )
            .selectExpr(
                "feature_name",
                "x",
                f"stack({len(fit_nos)}, {stack_args}) AS (fit_no, copies, so_far, n, total)",
            )
            .filter("copies > 0")
            .groupBy("fit_no", "feature_name")
            .agg(
                *named_exprs(
                    n_rows="max(n)",
                    n_missing="sum(nvl2(x, 0, copies))",
                    mean="if(min(x) = max(x), min(x), try_divide(max(total), max(n)))",
                    squares="sum(copies * pow(x - try_divide(total, n), 2))",
                    median=f"{median_low} + ({median_high} - {median_low}) / 2",
                    observed_min="min(x)",
                    observed_max="max(x)",
                )
            )
            .select(
                "fit_no",
                "feature_name",
                *named_exprs(
                    fill_number="coalesce(median, 0)",
                    scaler_mean=f"coalesce(mean + (median - mean) * {missing_rate}, 0)",
                    scaler_scale=f"if(observed_min < observed_max, sqrt({variance}), 1)",
                ),
                "observed_min",
                "observed_max",
            )
        )
        return [
            row.asDict()
            for row in collect_bounded(stats_df, "pairs of fit and feature")
        ]


def _compute_level_stats(
    train_df: DataFrame, names: Sequence[str]
) -> tuple[list[dict], DataFrame]:
    """Return the most frequent level and level count per fit and feature, and a table of all levels indexed from 0."""
    group_cols = ["fit_no", "feature_name"]
    value_counts_df = (
        stack_columns(train_df, names, "string", ["fit_nos"])
        .groupBy("fit_nos", "feature_name", "value")
        .count()
    )
    fit_counts_df = (
        explode_fit_nos(value_counts_df)
        .groupBy(*group_cols, "value")
        .agg(*named_exprs(copies="sum(count)"))
    )
    levels_df = number_rows(
        fit_counts_df, ["value IS NULL", "value"], group_cols
    ).select(
        *group_cols,
        "copies",
        *named_exprs(level_text="value", level_no="int(rank_no - 1)"),
    )
    is_not_null = "level_text IS NOT NULL"
    stats_df = levels_df.groupBy(*group_cols).agg(
        *named_exprs(
            fill_level=f"(min(struct(-copies, level_text)) FILTER (WHERE {is_not_null})).level_text",
            fill_no=f"(min(struct(-copies, level_no)) FILTER (WHERE {is_not_null})).level_no",
            level_count="int(count(level_text))",
            inline=f"""map_from_entries(collect_list(struct(level_text, level_no))
                FILTER (WHERE {is_not_null} AND level_no < {MAX_INLINE_LEVELS}))""",
        )
    )
    entries = [
        row.asDict() for row in collect_bounded(stats_df, "pairs of fit and feature")
    ]
    return entries, levels_df.filter(is_not_null).drop("copies")
