"""Evaluation metrics for classification, regression and clustering.

Inputs have the columns ``actual`` and ``predicted``. ``by`` lists the grouping columns that identify an evaluation,
so one plan covers every model and fold. Rows are pre-aggregated before the shuffle, so class imbalance causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.functions.formulas import pair_count
from fairfold.operators.ordering import number_rows
from fairfold.sources.scratch import materialize


def classification_summary(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, balanced accuracy (over true classes), and macro and weighted F1 (over all classes seen)."""
    return (
        _compute_class_metrics(predictions_df, by)
        .groupBy(*by)
        .agg(
            *named_exprs(
                n_samples="sum(support)",
                accuracy="sum(correct) / sum(support)",
                balanced_accuracy="avg(recall_value) FILTER (WHERE support > 0)",
                macro_f1="avg(f1)",
                weighted_f1="sum(f1 * support) / sum(support)",
            )
        )
    )


def classification_report(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy, macro average and weighted average rows.

    Every row is a weighted mean of per-class scores; accuracy is the mean recall weighted by support.
    """
    stacked_df = _compute_class_metrics(predictions_df, by).selectExpr(
        *map(quoted, by),
        "support",
        """stack(4,
            'class',        class_code, 1L,      precision_value, recall_value, f1,
            'accuracy',     NULL,       support, NULL,            NULL,         recall_value,
            'macro avg',    NULL,       1L,      precision_value, recall_value, f1,
            'weighted avg', NULL,       support, precision_value, recall_value, f1
        ) AS (line_kind, class_code, weight, precision_value, recall_value, f1)""",
    )
    means = {
        name: f"sum({name} * weight) / sum(weight)"
        for name in ("precision_value", "recall_value", "f1")
    }
    return stacked_df.groupBy(*by, "line_kind", "class_code").agg(
        *named_exprs(**means, support="sum(support)")
    )


def confusion_matrix(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for every ordered pair of labels seen in either column, including zero counts."""
    labels = "array_union(collect_set(actual), collect_set(predicted))"
    return _fill_missing_label_pairs(predictions_df, by, labels, labels)


def crosstab(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for every combination of an actual and a predicted label, including zero counts."""
    return _fill_missing_label_pairs(
        predictions_df, by, "collect_set(actual)", "collect_set(predicted)"
    )


def get_misclassified_rows(
    predictions_df: DataFrame, order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return misclassified rows with their ``error_no``, ordered by ``order_col``, and their group's ``error_count``."""
    errors_df = number_rows(
        predictions_df.filter("actual != predicted"), [quoted(order_col)], by
    )
    return errors_df.withColumnsRenamed(
        {"rank_no": "error_no", "n_rows": "error_count"}
    )


def majority_vote(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's most frequent ``predicted`` label (smallest on ties), its ``votes`` and total ``voters``."""
    return (
        predictions_df.groupBy(*by, "predicted")
        .agg(*named_exprs(votes="count(*)"))
        .groupBy(*by)
        .agg(
            *named_exprs(
                predicted="min(struct(-votes, predicted)).predicted",
                votes="int(max(votes))",
                voters="int(sum(votes))",
            )
        )
    )


def regression_summary(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE, MAE and R2. R2 is null for a single row; for a constant target it is 1 for a perfect fit, else 0."""
    mean_squared_error = "avg(pow(actual - predicted, 2))"
    return predictions_df.groupBy(*by).agg(
        *named_exprs(
            n_samples="count(*)",
            rmse=f"sqrt({mean_squared_error})",
            mae="avg(abs(actual - predicted))",
            r2=f"""CASE WHEN count(*) < 2 THEN NULL
                        WHEN min(actual) = max(actual) THEN double({mean_squared_error} = 0)
                        ELSE 1 - {mean_squared_error} / var_pop(actual) END""",
        )
    )


def adjusted_rand(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) of two labelings from their contingency table."""
    grouping_sets = [[*by, "actual", "predicted"], [*by, "actual"], [*by, "predicted"]]
    contingency_df = (
        _count_label_pairs(predictions_df, by)
        .groupingSets(grouping_sets, *by, "actual", "predicted")
        .agg(
            *named_exprs(
                size="sum(n_rows)",
                is_class="grouping(predicted) = 1",
                is_cluster="grouping(actual) = 1",
            )
        )
    )
    pair_counts_df = contingency_df.groupBy(*by).agg(
        *named_exprs(
            n_samples="sum(size) FILTER (WHERE is_class)",
            in_class=f"sum({pair_count('size')}) FILTER (WHERE is_class)",
            in_cluster=f"sum({pair_count('size')}) FILTER (WHERE is_cluster)",
            in_both=f"sum({pair_count('size')}) FILTER (WHERE NOT is_class AND NOT is_cluster)",
        )
    )
    expected = f"in_class * try_divide(in_cluster, {pair_count('n_samples')})"
    ari = f"coalesce(try_divide(in_both - {expected}, (in_class + in_cluster) / 2 - {expected}), 1)"
    return pair_counts_df.select(
        *by, "n_samples", *named_exprs(adjusted_rand_index=ari)
    )


def cluster_profile(assignments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the size and centroid (element-wise mean of ``features``) of each cluster identified by ``by``."""
    return (
        assignments_df.select(*by, F.posexplode("features"))
        .groupBy(*by, *named_exprs(feature_no="pos + 1"))
        .agg(*named_exprs(n_rows="count(*)", centre="avg(col)"))
    )


def _count_label_pairs(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return predictions_df.groupBy(*by, "actual", "predicted").agg(
        *named_exprs(n_rows="count(*)")
    )


def _compute_class_metrics(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each class seen in ``actual`` or ``predicted``. 0/0 is treated as 0."""
    stacked_df = predictions_df.selectExpr(
        *map(quoted, by),
        "actual = predicted AS is_correct",
        "stack(2, actual, true, predicted, false) AS (class_code, is_actual)",
    )
    counts_df = stacked_df.groupBy(*by, "class_code").agg(
        *named_exprs(
            support="count_if(is_actual)",
            claimed="count_if(NOT is_actual)",
            correct="count_if(is_actual AND is_correct)",
        )
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(correct, claimed), 0) AS precision_value",
        "coalesce(try_divide(correct, support), 0) AS recall_value",
        "2 * correct / (support + claimed) AS f1",
    )


def _fill_missing_label_pairs(
    predictions_df: DataFrame, by: Sequence[str], actual_agg: str, predicted_agg: str
) -> DataFrame:
    """Count label pairs, filling in zero for unobserved pairs in the cross product of the two aggregated label lists."""
    counts_df = materialize(_count_label_pairs(predictions_df, by))
    zero_counts_df = (
        counts_df.groupBy(*by)
        .agg(*named_exprs(actual=actual_agg, predicted=predicted_agg))
        .withColumn("actual", F.explode("actual"))
        .withColumn("predicted", F.explode("predicted"))
        .withColumn("n_rows", F.lit(0))
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(*by, "actual", "predicted")
        .agg(*named_exprs(n_rows="sum(n_rows)"))
    )
