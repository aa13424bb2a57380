"""Ranking evaluation: lift, gains, calibration and AUC metrics for prioritising contacts by score.

Inputs need a ``score`` and, except for :func:`rank_by_score`, a 0/1 ``target``. ``by`` lists the grouping columns
that identify a ranking, such as model and fold. ``tie_break`` lists the columns that order tied scores; they must
be unique within a ranking. Missing scores rank last and are excluded from precision-recall curves and AUC metrics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, named_exprs, quoted
from fairfold.functions.formulas import (
    ntile_from_rank,
    nan_to_null,
    fraction_to_row_count,
    threshold_class,
)
from fairfold.operators.lookup import LookupTable
from fairfold.operators.ordering import (
    ROW_COUNT,
    locate,
    number_rows,
    with_running_totals,
)
from fairfold.operators.score_runs import compute_auc_from_runs, sample_slice_boundaries
from fairfold.sources.scratch import is_materialized, materialize

# Contact budgets to report, as fractions of all scored rows. PRIMARY_BUDGET is the one used for decisions.
BUDGET_SHARES = (0.01, 0.05, 0.10, 0.20, 0.30)
PRIMARY_BUDGET = 0.10

NUM_SKETCH_QUANTILES = 2047
SKETCH_ACCURACY = 10_000


def validate_budget_shares(shares: Sequence[float]) -> None:
    if not shares or not all(0 < share <= 1 for share in shares):
        raise ValueError(f"budget shares must lie in (0, 1], got {list(shares)}")


def _nan_scores_to_null(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("score", F.expr(nan_to_null("score")))


def _descending_score_order(tie_break: Sequence[str]) -> list[str]:
    return ["score IS NULL", "-score", *map(quoted, tie_break)]


def rank_by_score(
    scored_df: DataFrame, tie_break: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no`` (1 for the highest score) and the size of the ranking as ``n_rows``."""
    return number_rows(
        _nan_scores_to_null(scored_df), _descending_score_order(tie_break), by
    )


def flag_budget(
    scored_df: DataFrame,
    tie_break: Sequence[str],
    by: Sequence[str] = (),
    share: float = PRIMARY_BUDGET,
) -> DataFrame:
    """Rank the rows and flag the top ``share`` as ``in_budget``. The cutoff may split tied scores."""
    validate_budget_shares([share])
    in_budget = F.expr(f"rank_no <= {fraction_to_row_count('n_rows', share)}")
    return rank_by_score(scored_df, tie_break, by).withColumn("in_budget", in_budget)


def budget_table(
    scored_df: DataFrame,
    tie_break: Sequence[str],
    by: Sequence[str] = (),
    shares: Sequence[float] = BUDGET_SHARES,
) -> DataFrame:
    """Return responders captured and lift per budget share, with each ranking's ``n_rows`` and ``base_rate``."""
    validate_budget_shares(shares)
    budget_share = F.explode(
        nested_literal(sorted(set(shares)), "array<double>")
    ).alias("budget_share")
    cutoff_ranks = f"array({', '.join(fraction_to_row_count('rows_total', share) for share in shares)})"
    cutoff_rows_df = (
        _cumulative_responders_by_rank(scored_df, tie_break, by, cutoff_ranks)
        .select("*", budget_share)
        .filter(f"rows_so_far = {fraction_to_row_count('rows_total', 'budget_share')}")
    )
    return cutoff_rows_df.select(
        *by,
        "budget_share",
        *named_exprs(
            n_rows="rows_total",
            base_rate="responders_total / rows_total",
            contacts="rows_so_far",
            responders="responders_so_far",
            response_rate="responders_so_far / rows_so_far",
            lift_vs_base="try_divide(responders_so_far / rows_so_far, responders_total / rows_total)",
            responders_captured_share="coalesce(try_divide(responders_so_far, responders_total), 0)",
        ),
    )


def cumulative_gains(
    scored_df: DataFrame, tie_break: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the cumulative gains curve: the shares of rows contacted and responders captured at each rank."""
    return _cumulative_responders_by_rank(scored_df, tie_break, by).selectExpr(
        *map(quoted, [*by, *tie_break]),
        "rows_so_far AS rank_no",
        "target",
        "score",
        "rows_so_far / rows_total AS share_contacted",
        "coalesce(try_divide(responders_so_far, responders_total), 0) AS responders_captured_share",
    )


def calibration_bands(
    scored_df: DataFrame,
    tie_break: Sequence[str],
    by: Sequence[str] = (),
    n_bands: int = 10,
) -> DataFrame:
    """Compare mean score with observed response rate in equal-frequency bands; band 1 has the highest scores."""
    if n_bands < 1:
        raise ValueError("at least one band is needed")
    return (
        rank_by_score(scored_df, tie_break, by)
        .groupBy(
            *by, *named_exprs(score_band=ntile_from_rank("rank_no", "n_rows", n_bands))
        )
        .agg(
            *named_exprs(
                n_rows="count(*)",
                mean_score="avg(score)",
                response_rate="avg(target)",
                min_score="min(score)",
                max_score="max(score)",
            )
        )
    )


def segment_review(
    scored_df: DataFrame,
    segment_col: str,
    tie_break: Sequence[str],
    by: Sequence[str] = (),
    share: float = PRIMARY_BUDGET,
) -> DataFrame:
    """Return the row count, response rate and mean score of each segment, inside and outside the budget."""
    return (
        flag_budget(scored_df, tie_break, by, share)
        .groupBy(*by, segment_col, "in_budget")
        .agg(
            *named_exprs(
                n_rows="count(*)", response_rate="avg(target)", mean_score="avg(score)"
            )
        )
    )


def compare_local_and_global_budgets(
    scored_df: DataFrame,
    unit_col: str,
    tie_break: Sequence[str],
    by: Sequence[str] = (),
    share: float = PRIMARY_BUDGET,
) -> DataFrame:
    """Compare each unit's contacts and responders under a per-unit budget and under one global budget."""
    global_flags_df = flag_budget(scored_df, tie_break, by, share).withColumnRenamed(
        "in_budget", "in_shared_budget"
    )
    flagged_df = flag_budget(
        global_flags_df.drop("rank_no", "n_rows"), tie_break, [*by, unit_col], share
    )
    return flagged_df.groupBy(*by, unit_col).agg(
        *named_exprs(
            n_rows="count(*)",
            responders="sum(target)",
            local_contacts="count_if(in_budget)",
            local_responders="count_if(in_budget AND target = 1)",
            local_lift="try_divide(avg(target) FILTER (WHERE in_budget), avg(target))",
            global_contacts="count_if(in_shared_budget)",
            global_responders="count_if(in_shared_budget AND target = 1)",
        )
    )


def precision_recall_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision and recall at each distinct score, highest first. Point 0 is the zero-recall endpoint."""
    point_sql = """struct(
        steps_so_far AS point_no,
        score AS threshold,
        responders_so_far / rows_so_far AS precision_value,
        coalesce(try_divide(responders_so_far, responders_total), 1) AS recall_value)"""
    endpoint_sql = "struct(0L AS point_no, double(NULL) AS threshold, 1D AS precision_value, 0D AS recall_value)"
    return _cumulative_counts_by_score(_drop_missing_scores(scored_df), by).selectExpr(
        *map(quoted, by),
        f"inline(if(steps_so_far = 1, array({endpoint_sql}, {point_sql}), array({point_sql})))",
    )


def ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), *, store: bool = True
) -> DataFrame:
    """Compute exact average precision, its lift over the base rate, and ROC AUC. Tied scores share one threshold.

    The scores are read twice. With ``store=False`` they are recomputed instead of materialized, which uses no storage.
    """
    if store and not is_materialized(scored_df):
        scored_df = materialize(scored_df.select(*by, "score", "target"))
    if (boundaries := sample_slice_boundaries(scored_df, by)) is None:
        return _compute_auc_metrics(
            _cumulative_counts_by_score(_drop_missing_scores(scored_df), by), by
        )
    return _with_lift(compute_auc_from_runs(scored_df, by, boundaries), by)


def approximate_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), share: float = PRIMARY_BUDGET
) -> DataFrame:
    """Approximate :func:`ranking_metrics` without sorting the rows, and add the ``cutoff`` score of the top ``share``.

    Scores are bucketed at approximate quantiles of the responders' scores. Each boundary value gets its own bucket,
    so heavily tied scores stay exact, and a bucket between two boundaries holds under 0.1% of the responders. This
    bounds the error in average precision and ROC AUC at about 0.002 for any score distribution.
    """
    validate_budget_shares([share])
    valid_df = materialize(
        _drop_missing_scores(scored_df).select(*by, "score", "target")
    )
    probabilities = nested_literal(
        [i / (NUM_SKETCH_QUANTILES - 1) for i in range(NUM_SKETCH_QUANTILES)],
        "array<double>",
    )
    quantile_lookup = LookupTable(
        valid_df.groupBy(*by).agg(
            F.approx_percentile(
                F.expr("if(target = 1, score, NULL)"), probabilities, SKETCH_ACCURACY
            ).alias("cuts"),
            F.approx_percentile("score", 1.0 - share, SKETCH_ACCURACY).alias("cutoff"),
        ),
        by,
    )
    bucketed_df = locate(
        quantile_lookup.attach(valid_df),
        "score",
        "cuts",
        NUM_SKETCH_QUANTILES,
        "passed",
    ).selectExpr(
        *map(quoted, by),
        "target",
        "double(2 * passed - int(get(cuts, passed - 1) <=> score)) AS score",
    )
    return quantile_lookup.attach(
        _compute_auc_metrics(_cumulative_counts_by_score(bucketed_df, by), by)
    ).drop("cuts")


def confusion_counts_at_threshold(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Return the confusion matrix counts, predicting positive for scores at or above ``threshold``."""
    return (
        _drop_missing_scores(scored_df)
        .withColumn("predicted", F.expr(threshold_class("score", threshold)))
        .groupBy(*by)
        .agg(
            *named_exprs(
                true_positives="count_if(predicted = 1 AND target = 1)",
                false_positives="count_if(predicted = 1 AND target = 0)",
                false_negatives="count_if(predicted = 0 AND target = 1)",
                true_negatives="count_if(predicted = 0 AND target = 0)",
            )
        )
    )


def with_balanced_accuracy(counts_df: DataFrame) -> DataFrame:
    """Add the mean per-class recall to :func:`confusion_counts_at_threshold` output; null unless both classes occur."""
    return counts_df.selectExpr(
        "*",
        """(try_divide(true_positives, true_positives + false_negatives)
            + try_divide(true_negatives, true_negatives + false_positives)) / 2 AS balanced_accuracy""",
    )


def _drop_missing_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter("score IS NOT NULL AND NOT isnan(score)")


def _cumulative_responders_by_rank(
    scored_df: DataFrame,
    tie_break: Sequence[str],
    by: Sequence[str],
    only_ranks: str | None = None,
) -> DataFrame:
    projected_df = _nan_scores_to_null(scored_df).select(
        *by, *tie_break, "score", "target"
    )
    return with_running_totals(
        projected_df,
        _descending_score_order(tie_break),
        {**ROW_COUNT, "responders": "target"},
        by,
        only_ranks,
    )


def _cumulative_counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, with cumulative counts in descending score order."""
    score_counts_df = scored_df.groupBy(*by, "score").agg(
        *named_exprs(n_rows="count(*)", responders="sum(target)")
    )
    return with_running_totals(
        score_counts_df,
        ["-score"],
        {"steps": "1", "rows": "n_rows", "responders": "responders"},
        by,
    )


def _compute_auc_metrics(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    recall_gains_df = cumulative_df.selectExpr(
        "*",
        "try_divide(responders, responders_total) AS recall_gain",
        "rows_total - responders_total AS others_total",
        "rows_so_far - responders_so_far - (n_rows - responders) / 2 AS others_ahead",
    )
    metrics_df = recall_gains_df.groupBy(*by).agg(
        *named_exprs(
            n_rows="sum(n_rows)",
            base_rate="sum(responders) / sum(n_rows)",
            average_precision="coalesce(sum(recall_gain * (responders_so_far / rows_so_far)), 0)",
            roc_auc="sum(recall_gain * (1 - try_divide(others_ahead, others_total)))",
        )
    )
    return _with_lift(metrics_df, by)


def _with_lift(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    lift = named_exprs(ap_lift="try_divide(average_precision, base_rate)")
    return metrics_df.select(
        *by, "n_rows", "base_rate", "average_precision", *lift, "roc_auc"
    )
