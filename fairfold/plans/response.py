"""Campaign response models: selected on the early calls and evaluated once on the late-call holdout."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.errors import VerificationError
from fairfold.functions.columns import named_exprs
from fairfold.models.candidates import (
    Candidates,
    Fitted,
    describe_model_spec,
    fit_candidates,
)
from fairfold.models.effects import build_effect_table
from fairfold.models.forest import Forest
from fairfold.models.forward import (
    FoldEvaluation,
    evaluate_expanding_folds,
    build_response_problem,
    predict_response_scores,
    validate_forward,
)
from fairfold.models.importance import average_precision, permutation_importance
from fairfold.models.logistic import Baseline, Logistic
from fairfold.operators import profiling, ranking
from fairfold.operators.comparison import compare_values
from fairfold.operators.crossing import Crossing
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.splits import OrderedSplit, split_in_order
from fairfold.plans.campaign import (
    CATEGORICAL_FEATURES,
    CONTACT_KEY,
    LEAKAGE_COLUMN,
    NUMERIC_FEATURES,
    pre_call_features,
    prepare_calls,
    prepare_contacts,
    split_calls,
)
from fairfold.plans.ingest import ingest
from fairfold.plans.inputs import UNKNOWN_TOKEN
from fairfold.session import map_concurrently
from fairfold.sources.results import Run, get_latest_run, publish
from fairfold.sources.tables import CALL_COLUMNS, CAMPAIGN_CONTACTS, PLANNED_CONTACTS

__all__ = [
    "forward_validation",
    "forward_fold_metrics",
    "pooled_oof_metrics",
    "campaign_response_report",
    "logistic_binary",
    "branch_effects_model",
    "leakage_comparison",
    "response_permutation_importance",
    "calling_list",
    "campaign_call_plan",
]

# Default candidate models, keyed by the name used in reports.
LOGISTIC_C_VALUES = (0.3, 1.0, 3.0)
RESPONSE_CANDIDATES: Candidates = {
    "Dummy majority": Baseline(),
    **{
        f"Balanced logistic regression C={c}": Logistic(c, balanced=True)
        for c in LOGISTIC_C_VALUES
    },
    **{
        f"Class-weighted random forest leaf={min_leaf} features={max_features}": Forest(
            n_trees=50, min_leaf=min_leaf, max_features=max_features, balanced=True
        )
        for min_leaf in (20, 50)
        for max_features in ("sqrt", 0.5)
    },
}
BALANCED_LOGISTIC: Candidates = {
    "Balanced logistic regression C=1.0": Logistic(balanced=True)
}
# Columns that define a customer segment within a branch.
BRANCH_SEGMENT_COLUMNS = ("branch", "job", "education")
# A reloaded model must reproduce its original scores within this tolerance.
RELOAD_TOLERANCE = 1e-10


def _evaluate_candidates(
    spark: SparkSession, data_dir: str, candidates: Candidates, seed: int
) -> FoldEvaluation:
    features = pre_call_features()
    return evaluate_expanding_folds(
        split_calls(spark, data_dir, features), features, candidates, seed
    )


def _build_study_settings(candidates: Candidates, seed: int) -> dict:
    """Return the study metadata: candidate parameters, selection metric, budget policy and seed."""
    return {
        "candidates": {
            name: describe_model_spec(model_spec)
            for name, model_spec in candidates.items()
        },
        "selection_metric": "mean average precision over the folds",
        "budget_shares": list(ranking.BUDGET_SHARES),
        "primary_budget_share": ranking.PRIMARY_BUDGET,
        "seed": seed,
    }


def _load_saved_model(spark: SparkSession, model_dir: str) -> Fitted:
    return Fitted.load(get_latest_run(spark, model_dir).section("model"))


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[Fitted, OrderedSplit]:
    """Return a model and the early/late split of the calls.

    Loads the model from ``model_dir`` if given, otherwise fits a class-weighted logistic regression on the early calls.
    """
    saved_model = _load_saved_model(spark, model_dir) if model_dir else None
    features = saved_model.problem.features if saved_model else pre_call_features()
    split = split_calls(spark, data_dir, features)
    return (
        saved_model
        or fit_candidates(
            split.early,
            build_response_problem(CONTACT_KEY, features),
            BALANCED_LOGISTIC,
        ),
        split,
    )


def forward_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidates: Candidates = RESPONSE_CANDIDATES,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    train_fraction: float = 0.75,
    n_folds: int = 4,
    min_train_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select a response model using only the early calls, refit it, and evaluate it once on the late calls.

    Writes ``leaderboard``, ``fold_metrics``, ``late_scores``, ``late_budgets``, the refitted ``model``, and
    ``settings.json`` with every candidate's parameters and the budget policy.
    """
    features = pre_call_features(numeric, categorical)
    split = split_calls(
        spark,
        data_dir,
        features,
        train_fraction=train_fraction,
        n_folds=n_folds,
        min_train_rows=min_train_rows,
    )
    study = validate_forward(split, features, candidates, seed)
    with publish(spark, "forward_validation", output_dir) as run:
        study.fitted.save(run.section("model"))
        run.write_json("settings.json", _build_study_settings(candidates, seed))
        run.write_all(
            leaderboard=study.summary,
            fold_metrics=study.folds.metrics,
            late_scores=study.late_scores,
            late_budgets=study.late_budgets,
        )
    return study.summary


def forward_fold_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidates: Candidates = RESPONSE_CANDIDATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit each candidate on each expanding-window fold and compute ranking metrics on the next block of calls.

    Writes ``fold_metrics`` and the underlying ``validation_scores``.
    """
    folds = _evaluate_candidates(spark, data_dir, candidates, seed)
    with publish(spark, "forward_fold_metrics", output_dir) as run:
        return run.write_all(
            fold_metrics=folds.metrics, validation_scores=folds.scores
        )["fold_metrics"]


def pooled_oof_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidates: Candidates = RESPONSE_CANDIDATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pool the best candidate's out-of-fold scores and evaluate them as a single ranking.

    Writes ``pooled_scores`` and ``pooled_metrics``.
    """
    folds = _evaluate_candidates(spark, data_dir, candidates, seed)
    with publish(spark, "pooled_oof_metrics", output_dir) as run:
        pooled_df = run.write("pooled_scores", folds.pooled_scores)
        metrics_df = ranking.ranking_metrics(pooled_df, ["model_name"])
        budgets_df = ranking.budget_table(pooled_df, CONTACT_KEY, ["model_name"]).drop(
            "n_rows", "base_rate"
        )
        columns = [
            "budget_share",
            *metrics_df.columns,
            "contacts",
            "responders",
            "lift_vs_base",
        ]
        return run.write(
            "pooled_metrics", budgets_df.join(metrics_df, "model_name").select(columns)
        )


def campaign_response_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    candidates: Candidates = RESPONSE_CANDIDATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the response study end to end from the source archives, and compare early and late lift per budget.

    Writes the ingested calls under ``ingest``, their data profile, the model comparison, and the scores, curves and
    diagnostics for the selected model's early (out-of-fold) and late (holdout) rankings.
    """
    key_cols = ["file_id", "row_no"]
    features = pre_call_features()
    with publish(spark, "campaign_response_report", output_dir) as run:
        calls_df = ingest(run.section("ingest"), data_dir, "campaign_zip", files)
        split = split_in_order(prepare_calls(calls_df, key_cols, features), key_cols)
        study = validate_forward(split, features, candidates, seed)
        run.write_json("settings.json", _build_study_settings(candidates, seed))

        early_df = study.folds.pooled_scores.drop("fold_no").withColumn(
            "design", F.lit("Early pooled OOF")
        )
        late_df = study.late_scores.withColumn("design", F.lit("Late stress test"))
        scores_df = run.write("scores", early_df.unionByName(late_df))
        group_cols = ["design", "model_name"]
        late_channel_df = late_df.join(
            split.late.select(*key_cols, *named_exprs(channel="contact")), key_cols
        )
        table_builders = {
            "budgets": lambda: ranking.budget_table(
                scores_df, key_cols, group_cols
            ).selectExpr("design", "budget_share", "* EXCEPT (design, budget_share)"),
            "precision_recall": lambda: ranking.precision_recall_curve(
                scores_df, group_cols
            ),
            "gains": lambda: ranking.cumulative_gains(scores_df, key_cols, group_cols),
            "late_calibration": lambda: ranking.calibration_bands(
                late_df, key_cols, group_cols
            ),
            "late_channel_review": lambda: ranking.segment_review(
                late_channel_df, "channel", key_cols, group_cols
            ),
            "target_balance": lambda: profiling.class_balance(calls_df, "y"),
            "unknown_counts": lambda: profiling.token_counts(calls_df, UNKNOWN_TOKEN),
            "split_summary": split.summary,
            "leaderboard": lambda: study.summary,
            "fold_metrics": lambda: study.folds.metrics,
        }
        budgets_df, *_ = map_concurrently(
            spark, lambda name: run.write(name, table_builders[name]()), table_builders
        )
        return budgets_df


def logistic_binary(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = LOGISTIC_C_VALUES,
) -> DataFrame:
    """Fit a class-weighted logistic regression on the early calls for each ``c`` value and score the late calls."""
    features = pre_call_features()
    split = split_calls(spark, data_dir, features)
    candidates = {str(c): Logistic(c, balanced=True) for c in penalties}
    fitted = fit_candidates(
        split.early, build_response_problem(CONTACT_KEY, features), candidates
    )
    scores_df = predict_response_scores(fitted, split.late)
    return scores_df.selectExpr(
        "double(model_name) AS c", "contact_id", "target", "score"
    )


def branch_effects_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segment: Sequence[str] = BRANCH_SEGMENT_COLUMNS,
    own_categories: Sequence[str] = (),
    c: float = 1.0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit the response model with per-branch and per-branch-segment effects, and return all effects.

    Every level seen in the early calls gets a coefficient, however rare; regularization shrinks those of small groups
    toward 0. ``own_categories`` lists additional call table columns, of any cardinality, to encode the same way.
    Fitting stops after a Newton step below ``tolerance``. Writes the ``model``, ``late_scores`` and ``effects``.
    """
    base_features = pre_call_features(
        NUMERIC_FEATURES, (*CATEGORICAL_FEATURES, "branch", *own_categories)
    )
    segment_cols = pre_call_features((), segment).categorical
    calls_df = CAMPAIGN_CONTACTS.read(
        spark, data_dir, *CALL_COLUMNS, "branch_id", *own_categories
    )
    prepared_df = prepare_calls(
        calls_df.withColumn("branch", F.col("branch_id").cast("string")),
        CONTACT_KEY,
        base_features,
    )
    split = split_in_order(prepared_df, CONTACT_KEY, n_folds=1)
    feature_cross = Crossing.fit(split.early, "branch_segment", segment_cols)
    early_df = feature_cross.transform(split.early)
    late_df = feature_cross.transform(split.late)

    model_name = "effects"
    features = replace(
        base_features, categorical=(*base_features.categorical, feature_cross.name)
    )
    model_spec = Logistic(c, balanced=True, tolerance=tolerance)
    fitted = fit_candidates(
        early_df,
        build_response_problem(CONTACT_KEY, features),
        {model_name: model_spec},
    )
    with publish(spark, "branch_effects_model", output_dir) as run:
        fitted.save(run.section("model"))
        feature_cross.save(run.section("model"))
        scores_df = run.write(
            "late_scores", predict_response_scores(fitted, late_df).drop("fold_no")
        )
        metrics_row = ranking.ranking_metrics(scores_df, ["model_name"]).first()
        late_metrics = {
            "late_ap": metrics_row.average_precision,
            "late_auc": metrics_row.roc_auc,
        }
        metric_cols = {
            metric: F.lit(value).cast("double")
            for metric, value in late_metrics.items()
        }
        return run.write(
            "effects",
            build_effect_table(fitted, model_name, early_df).withColumns(metric_cols),
        )


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage from call duration, known only after the call, inflates validation scores."""
    base_features = pre_call_features()
    leaky_features = base_features.admit_leak(LEAKAGE_COLUMN)
    feature_sets = {
        "without duration": base_features,
        "with duration (leaky)": leaky_features,
    }
    split = split_calls(spark, data_dir, leaky_features)

    def evaluate_feature_set(name: str) -> DataFrame:
        return evaluate_expanding_folds(
            split, feature_sets[name], BALANCED_LOGISTIC
        ).metrics.agg(
            F.lit(name).alias("feature_set"),
            F.lit(len(feature_sets[name].columns)).alias("feature_count"),
            *named_exprs(
                validation_rows="sum(validation_rows)",
                ap_mean="avg(average_precision)",
                ap_std="stddev_pop(average_precision)",
            ),
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, evaluate_feature_set, feature_sets)
    )


def response_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    n_repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the drop in average precision on the late calls when each pre-call feature is permuted.

    ``model_dir`` is the output directory of a ``forward_validation`` run whose selected model is evaluated. If
    omitted, a class-weighted logistic regression is fitted on the early calls.
    """
    fitted, split = _load_or_fit_model(spark, data_dir, model_dir)
    importance_df = permutation_importance(
        fitted, split.late, average_precision, n_repeats, seed
    )
    return importance_df.withColumnsRenamed(
        {"n_rows": "late_rows", "baseline": "baseline_ap"}
    )


def calling_list(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    table: str = PLANNED_CONTACTS.name,
    share: float = ranking.PRIMARY_BUDGET,
) -> DataFrame:
    """Score and rank prospective contacts with a response model, and flag those within the budget.

    Contacts are read from ``table``, which needs only the model's input columns. ``model_dir`` is the output directory
    of a ``forward_validation`` run whose selected model is used for scoring. If omitted, a class-weighted logistic
    regression is fitted on the early calls.
    """
    fitted = (
        _load_saved_model(spark, model_dir)
        if model_dir
        else _load_or_fit_model(spark, data_dir)[0]
    )
    contacts = prepare_contacts(
        spark, data_dir, replace(PLANNED_CONTACTS, name=table), fitted.problem.features
    )
    return _rank_contacts(fitted, contacts, share)


def campaign_call_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    share: float = ranking.PRIMARY_BUDGET,
    candidates: Candidates = RESPONSE_CANDIDATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select and save a response model, then build the call plan using only the reloaded model.

    Writes the ``model`` selected by forward validation and the ``call_plan``: all planned contacts, ranked, with the
    top ``share`` flagged. Nothing is published unless the reloaded model reproduces its scores on the late calls. If
    ``model_dir`` points to an earlier run's output, training is skipped and only the planned contacts are read.
    """
    ranking.validate_budget_shares([share])
    saved_model = _load_saved_model(spark, model_dir) if model_dir else None
    contacts = prepare_contacts(
        spark,
        data_dir,
        PLANNED_CONTACTS,
        saved_model.problem.features if saved_model else pre_call_features(),
    )
    with publish(spark, "campaign_call_plan", output_dir) as run:
        ranked_df = _rank_contacts(
            saved_model or _save_best_model(run, data_dir, candidates, seed),
            contacts,
            share,
        )
        return run.write(
            "call_plan",
            ranked_df.select(
                "contact_id", "model_name", "score", "rank_no", "in_budget"
            ),
        )


def _save_best_model(
    run: Run, data_dir: str, candidates: Candidates, seed: int
) -> Fitted:
    """Run forward validation, save the refitted best model, and return the reloaded copy after verifying its scores."""
    features = pre_call_features()
    split = split_calls(run.spark, data_dir, features)
    study = validate_forward(split, features, candidates, seed)
    study.fitted.save(run.section("model"))
    run.write_json(
        "settings.json",
        _build_study_settings(candidates, seed) | {"winner": study.folds.winner},
    )
    reloaded_model = Fitted.load(run.section("model"))
    score_dfs = study.late_scores, predict_response_scores(reloaded_model, split.late)
    if mismatch := compare_values(
        *score_dfs, CONTACT_KEY, "score", RELOAD_TOLERANCE
    ).first():
        raise VerificationError(
            f"the saved model does not reproduce the score of contact {mismatch.contact_id}"
        )
    return reloaded_model


def _rank_contacts(fitted: Fitted, contacts: DataFrame, share: float) -> DataFrame:
    scores_df = fitted.predict(contacts).selectExpr(
        "model_name", "contact_id", "probabilities[1] AS score"
    )
    return ranking.flag_budget(scores_df, CONTACT_KEY, ["model_name"], share).drop(
        "n_rows"
    )
