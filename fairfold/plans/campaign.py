"""Turn raw campaign calls into leakage-free model input: features, time-ordered splits and per-fold statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairfold.functions.columns import named_exprs, lookup_by_fit
from fairfold.operators.cleaning import (
    normalize_missing,
    require_columns,
    split_sentinel,
)
from fairfold.operators.encoding import FeatureRoles
from fairfold.operators.profiling import class_baselines
from fairfold.operators.splits import OrderedSplit, split_in_order
from fairfold.plans.inputs import NEVER_CALLED_SENTINEL, UNKNOWN_TOKEN, with_target
from fairfold.sources.results import publish
from fairfold.sources.tables import CALL_COLUMNS, CAMPAIGN_CONTACTS, Table

__all__ = [
    "campaign_prepare",
    "ordered_split",
    "split_summary",
    "fold_baselines",
    "fold_statistics",
    "fold_safe_preprocess",
]

# Features available before a call is made, in model input order. Call duration is only known afterwards.
NUMERIC_FEATURES = (
    "age",
    "campaign",
    "pdays_clean",
    "pdays_was_999",
    "previous",
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
)
CATEGORICAL_FEATURES = (
    "job",
    "marital",
    "education",
    "credit_default",
    "housing",
    "loan",
    "contact",
    "contact_month",
    "day_of_week",
    "poutcome",
)
LEAKAGE_COLUMN = "duration"

CONTACT_KEY = ["contact_id"]


def pre_call_features(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> FeatureRoles:
    """Build the feature roles for the given columns, rejecting call duration because it leaks the target."""
    return FeatureRoles(tuple(numeric), tuple(categorical), excluded=(LEAKAGE_COLUMN,))


def prepare_calls(
    calls_df: DataFrame, key: Sequence[str], features: FeatureRoles
) -> DataFrame:
    """Return the key, the features with all missing values normalized to null, and the binary ``target``."""
    require_columns(calls_df, [*key, *CALL_COLUMNS], "the call table")
    cleaned_df = with_target(
        split_sentinel(
            normalize_missing(calls_df, UNKNOWN_TOKEN), "pdays", NEVER_CALLED_SENTINEL
        )
    )
    require_columns(cleaned_df, features.columns, "the call table")
    return cleaned_df.select(*key, *features.columns, "target")


def prepare_contacts(
    spark: SparkSession, data_dir: str, table: Table, features: FeatureRoles
) -> DataFrame:
    """Return the key and features of contacts that may not have been called yet. No other columns are required."""
    source_cols = [
        "pdays" if name.startswith("pdays_") else name for name in features.columns
    ]
    cleaned_df = normalize_missing(
        table.read(spark, data_dir, *source_cols), UNKNOWN_TOKEN
    )
    features_df = (
        split_sentinel(cleaned_df, "pdays", NEVER_CALLED_SENTINEL)
        if "pdays" in source_cols
        else cleaned_df
    )
    return features_df.select(*CONTACT_KEY, *features.columns)


def split_calls(
    spark: SparkSession, data_dir: str, features: FeatureRoles, **design: float | None
) -> OrderedSplit:
    """Prepare the calls and split them in source order. ``design`` is forwarded to :func:`split_in_order`."""
    calls_df = CAMPAIGN_CONTACTS.read(spark, data_dir, *CALL_COLUMNS)
    return split_in_order(
        prepare_calls(calls_df, CONTACT_KEY, features), CONTACT_KEY, **design
    )


def _split_outcomes(spark: SparkSession, data_dir: str) -> OrderedSplit:
    return split_in_order(
        with_target(CAMPAIGN_CONTACTS.read(spark, data_dir, "y")).drop("y"), CONTACT_KEY
    )


def campaign_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Write ``modelling_table`` (pre-call features and a binary target) and ``feature_roles``."""
    features = pre_call_features(numeric, categorical)
    prepared_df = prepare_calls(
        CAMPAIGN_CONTACTS.read(spark, data_dir, *CALL_COLUMNS), CONTACT_KEY, features
    )
    with publish(spark, "campaign_prepare", output_dir) as run:
        return run.write_all(
            modelling_table=prepared_df, feature_roles=features.table(spark)
        )["modelling_table"]


def ordered_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_fraction: float = 0.75,
    n_folds: int = 4,
) -> DataFrame:
    """Assign contacts in time order to early and late segments, with expanding-window folds in the early one."""
    contacts_df = CAMPAIGN_CONTACTS.read(spark, data_dir, *CONTACT_KEY)
    return split_in_order(contacts_df, CONTACT_KEY, train_fraction, n_folds).design()


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row range, size and response rate of both segments and each validation block to reveal drift."""
    return _split_outcomes(spark, data_dir).summary()


def fold_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class priors, the majority-class baseline and balanced class weights for each training window."""
    training_df = (
        _split_outcomes(spark, data_dir)
        .fold_training()
        .withColumnRenamed("fit_no", "fold_no")
    )
    return class_baselines(training_df, "target", ["fold_no"])


def fold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each fold's imputation values, scaling parameters and category levels on its training rows only."""
    features = pre_call_features()
    encoder = features.fit(split_calls(spark, data_dir, features).fold_members())
    return encoder.statistics_table(spark).withColumnRenamed("fit_no", "fold_no")


def fold_safe_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and one-hot encode each fold's input, fitting on training rows only to avoid leakage."""
    features = pre_call_features()
    split = split_calls(spark, data_dir, features)
    encoder = features.fit(split.fold_members())
    n_indicators = {
        fit_no: width - len(features.numeric)
        for fit_no, width in encoder.widths.items()
    }
    training_df = split.fold_training().selectExpr("*", "'train' AS fold_role")
    validation_df = split.fold_validation().selectExpr("*", "'validation' AS fold_role")
    return encoder.transform(training_df.unionByName(validation_df)).select(
        *named_exprs(fold_no="fit_no"),
        "contact_id",
        "fold_role",
        "numeric_values",
        lookup_by_fit(n_indicators, "int").alias("indicator_count"),
        *named_exprs(active_indicators="array_remove(indicators, -1)"),
    )
