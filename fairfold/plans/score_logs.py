"""Ranking reports on the scores that response models logged before the calls were made."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.functions.formulas import nan_to_null, threshold_class
from fairfold.operators import ranking
from fairfold.operators.comparison import compare_values
from fairfold.operators.splits import assign_consecutive_blocks
from fairfold.plans.inputs import UNKNOWN_TOKEN, with_target
from fairfold.sources.tables import CAMPAIGN_CONTACTS, CONTACT_SCORES

__all__ = [
    "attach_predictions",
    "ranked_contact_list",
    "budget_table",
    "cumulative_gains",
    "calibration_bands",
    "pr_curve",
    "ranking_metrics",
    "approx_ranking_metrics",
    "segment_review",
    "branch_budget_lift",
    "logged_model_selection",
    "score_run_diff",
]

MODEL_KEY = ["model_name"]
SOURCE_ORDER_COLUMNS = ["contact_id"]


def _load_scored_calls(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Inner-join the logged scores to each call's 0/1 ``target`` and the given attributes on ``contact_id``."""
    calls_df = (
        with_target(CAMPAIGN_CONTACTS.scan(spark, data_dir, "y", *attributes))
        .drop("y")
        .distinct()
    )
    return CONTACT_SCORES.read(spark, data_dir, "score").join(calls_df, "contact_id")


def attach_predictions(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Return each score with its thresholded prediction, the actual outcome and the contact's attributes."""
    attributes = ["age", "job", "contact", "duration"]
    predicted_expr = threshold_class("score", threshold)
    return _load_scored_calls(spark, data_dir, *attributes).selectExpr(
        "model_name",
        "contact_id",
        f"{nan_to_null('score')} AS score",
        f"{predicted_expr} AS predicted",
        "target",
        f"{predicted_expr} = target AS is_correct",
        *attributes,
    )


def ranked_contact_list(
    spark: SparkSession, data_dir: str, *, share: float = ranking.PRIMARY_BUDGET
) -> DataFrame:
    """Rank the scored contacts per model and flag those within the call budget."""
    scores_df = CONTACT_SCORES.read(spark, data_dir, "score")
    return ranking.flag_budget(scores_df, SOURCE_ORDER_COLUMNS, MODEL_KEY, share).drop(
        "n_rows"
    )


def budget_table(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Sequence[float] = ranking.BUDGET_SHARES,
) -> DataFrame:
    """Compute responders and lift per model when only the top-scored share of contacts is called."""
    budgets_df = ranking.budget_table(
        _load_scored_calls(spark, data_dir), SOURCE_ORDER_COLUMNS, MODEL_KEY, shares
    )
    return budgets_df.drop("n_rows", "base_rate")


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains curve: share of responders captured vs. share of contacts called."""
    return ranking.cumulative_gains(
        _load_scored_calls(spark, data_dir), SOURCE_ORDER_COLUMNS, MODEL_KEY
    )


def calibration_bands(
    spark: SparkSession, data_dir: str, *, n_bands: int = 10
) -> DataFrame:
    """Compare mean score with observed response rate in equal-frequency score bins per model."""
    return ranking.calibration_bands(
        _load_scored_calls(spark, data_dir), SOURCE_ORDER_COLUMNS, MODEL_KEY, n_bands
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score threshold."""
    return ranking.precision_recall_curve(
        _load_scored_calls(spark, data_dir), MODEL_KEY
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, its lift over the base rate, and ROC AUC."""
    return ranking.ranking_metrics(_load_scored_calls(spark, data_dir), MODEL_KEY)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's average precision, ROC AUC and top-10% cutoff without sorting the score log."""
    return ranking.approximate_ranking_metrics(
        _load_scored_calls(spark, data_dir), MODEL_KEY
    ).selectExpr(
        "model_name",
        "n_rows",
        "base_rate",
        "average_precision",
        "roc_auc",
        "cutoff AS top_10_cutoff",
    )


def segment_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rate and mean score by channel, inside and outside each model's top 10%."""
    scored_df = _load_scored_calls(spark, data_dir, "contact").withColumnRenamed(
        "contact", "channel"
    )
    review_df = ranking.segment_review(
        scored_df.replace(UNKNOWN_TOKEN, None, "channel"),
        "channel",
        SOURCE_ORDER_COLUMNS,
        MODEL_KEY,
    )
    return review_df.withColumnRenamed("in_budget", "in_top_10_percent")


def branch_budget_lift(
    spark: SparkSession, data_dir: str, *, share: float = ranking.PRIMARY_BUDGET
) -> DataFrame:
    """Compare a per-branch call budget with each branch's share of a single company-wide budget."""
    scored_df = _load_scored_calls(spark, data_dir, "branch_id")
    return ranking.compare_local_and_global_budgets(
        scored_df, "branch_id", SOURCE_ORDER_COLUMNS, MODEL_KEY, share
    )


def logged_model_selection(
    spark: SparkSession, data_dir: str, *, n_periods: int = 4
) -> DataFrame:
    """Rank the logged models by mean average precision over consecutive periods, and report its standard deviation."""
    periods_df = assign_consecutive_blocks(
        _load_scored_calls(spark, data_dir).dropna(subset="score"),
        "contact_id",
        n_periods,
    )
    model_metrics_df = (
        ranking.ranking_metrics(periods_df, [*MODEL_KEY, "block_no"])
        .groupBy(*MODEL_KEY)
        .agg(
            *named_exprs(
                n_blocks="int(count(*))",
                ap_mean="avg(average_precision)",
                ap_std="stddev_pop(average_precision)",
                lift_mean="avg(ap_lift)",
                auc_mean="avg(roc_auc)",
            )
        )
    )
    return model_metrics_df.selectExpr(
        "*", "row_number() OVER (ORDER BY round(ap_mean, 9) DESC, model_name) AS place"
    )


def score_run_diff(
    spark: SparkSession, data_dir: str, *, live: str = "live", rerun: str = "live_rerun"
) -> DataFrame:
    """Return the contacts whose scores differ between two runs of a model, or that appear in only one run."""
    scores_df = CONTACT_SCORES.scan(spark, data_dir, "score")
    run_dfs = [scores_df.filter(F.col("model_name") == name) for name in (live, rerun)]
    return (
        compare_values(*run_dfs, SOURCE_ORDER_COLUMNS, "score")
        .replace(
            {"only_left": "only_live", "only_right": "only_rerun"}, subset="reason"
        )
        .withColumnsRenamed({"left_value": "live_score", "right_value": "rerun_score"})
    )
