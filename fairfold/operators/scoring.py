"""Score and explain requests using the portable model that each one references.

Everything after the model lookup is a row-wise expression, so it supports streaming and needs no shuffle.
In the expressions, i indexes numeric inputs, j categorical inputs and k classes, and a *slot* is an index into the
encoded feature vector.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.functions.formulas import is_finite
from fairfold.operators.artifacts import ModelFormat, validate_artifacts
from fairfold.operators.lookup import LookupTable

TOP_CONTRIBUTIONS = 5
FEATURE_TYPE_PREFIX_PATTERN = "^(numeric|categorical)__"

# User-facing message templates, formatted with an input's label, unit and training range.
NOT_FINITE_MESSAGE = "%s must be a finite number."
UNSUPPORTED_CATEGORY_MESSAGE = "%s is not a supported category."
OUT_OF_RANGE_MESSAGE = "%s (%s) is outside the observed training range of %s to %s."


class PortableModels:
    """Score requests with the valid models in ``artifacts_df`` (``model_id``, ``artifact``).

    A request has a ``model_id`` and one column per input of the model format. Each prediction is explained by its
    ``top_n`` feature contributions.
    """

    def __init__(
        self,
        artifacts_df: DataFrame,
        model_format: ModelFormat,
        top_n: int = TOP_CONTRIBUTIONS,
    ):
        if top_n < 1:
            raise ValueError("top_n must be at least 1")
        self.format, self.top_n = model_format, top_n
        self._numeric = dict(enumerate(map(quoted, model_format.numeric)))
        self._categorical = dict(enumerate(map(quoted, model_format.categorical)))
        self._classes = range(model_format.n_classes)
        valid_df = validate_artifacts(artifacts_df, model_format).selectExpr(
            "model_id", "inline(array_compact(array(model)))"
        )
        self._models = LookupTable(
            valid_df.select("model_id", *named_exprs(**self._model_columns())),
            ["model_id"],
        )

    def score(self, requests_df: DataFrame) -> DataFrame:
        """Add ``status`` ('no_model', 'bad_input' or 'ok') and the prediction and explanation columns.

        ``problems`` lists the validation errors of a 'bad_input' request. The other columns are null unless the
        status is 'ok': ``classes``, ``logits`` and ``probabilities`` in the model's class order, ``predicted`` (the
        most probable class, first on ties), its ``probability``, ``warning_count``, ``warnings`` and the top
        ``contributions``. Spark prunes any columns that the caller does not select.
        """

        def if_scored(expr: str) -> str:
            return f"if(_is_scored, {expr}, NULL)"

        joined_df = self._models.attach(requests_df, "left")
        for step_exprs in self._softmax_steps():
            joined_df = joined_df.select("*", *named_exprs(**step_exprs))
        return joined_df.select(
            *map(quoted, requests_df.columns),
            *named_exprs(
                status="CASE WHEN _is_scored THEN 'ok' WHEN _classes IS NULL THEN 'no_model' ELSE 'bad_input' END",
                problems=f"if(status = 'bad_input', {self._problems()}, NULL)",
                classes=if_scored("_classes"),
                logits=if_scored(_array_sql(f"_logit_{k}" for k in self._classes)),
                probabilities=if_scored(
                    _array_sql(f"_weight_{k} * _top_chance" for k in self._classes)
                ),
                predicted=if_scored("_classes[_best]"),
                probability=if_scored("_top_chance"),
                warning_count=if_scored(
                    " + ".join(f"int({self._is_outside(i)})" for i in self._numeric)
                ),
                warnings=if_scored(self._warnings()),
                contributions=if_scored(self._contributions()),
            ),
        )

    def scenarios(self) -> DataFrame:
        """Generate what-if requests covering each model's boundary inputs, labeled by ``scenario``."""
        defaults = {
            name: f"_categorical[{j}].default" for j, name in self._categorical.items()
        }
        defaults |= {
            name: f"_numeric[{i}].default" for i, name in self._numeric.items()
        }
        minimums, medians, maximums = (
            {
                name: f"_numeric[{i}].observed_{statistic}"
                for i, name in self._numeric.items()
            }
            for statistic in ("min", "median", "max")
        )

        def scenario_sql(scenario: str, overrides: dict[str, str]) -> str:
            fields = ", ".join(
                f"{value} AS {name}" for name, value in (defaults | overrides).items()
            )
            return f"struct('{scenario}' AS scenario, {fields})"

        cases = [
            scenario_sql("default", {}),
            scenario_sql("small-morphology", minimums),
            scenario_sql("large-morphology", maximums),
        ]
        for (i, name), feature in zip(self._numeric.items(), self.format.numeric):
            edge_values = {
                "min": minimums[name],
                "median": medians[name],
                "max": maximums[name],
            }
            edge_values |= {
                "below": f"{minimums[name]} - _numeric[{i}].step",
                "above": f"{maximums[name]} + _numeric[{i}].step",
            }
            cases += [
                scenario_sql(f"{feature}-{edge}", {name: value})
                for edge, value in edge_values.items()
            ]

        options = {
            name: f"map_keys(_levels_{j})" for j, name in self._categorical.items()
        }
        combinations_df = self._models.table.selectExpr(
            "model_id", f"{scenario_sql('categories', medians | options)} AS cells"
        )
        combinations_df = combinations_df.select("model_id", "cells.*")
        for feature in self.format.categorical:
            combinations_df = combinations_df.withColumn(
                feature, F.explode(quoted(feature))
            )
        return self._models.table.selectExpr(
            "model_id", f"inline({_array_sql(cases)})"
        ).union(combinations_df)

    def _model_columns(self) -> dict[str, str]:
        """Return expressions that flatten a model for scoring. Flat columns keep generated code small enough to compile."""
        coefficients = "classifier.coefficients"
        options = "preprocessing.categorical_options"
        columns = {
            "_classes": "classes",
            "_names": f"transform(transformed_features, name -> regexp_replace(name, '{FEATURE_TYPE_PREFIX_PATTERN}', ''))",
            "_coefficients": coefficients,
            **{f"_intercept_{k}": f"classifier.intercepts[{k}]" for k in self._classes},
        }
        for kind in ("numeric", "categorical"):
            input_spec = f"get(filter(inputs.{kind}, own -> own.name = name), 0)"
            columns[f"_{kind}"] = (
                f"transform(preprocessing.{kind}_features, name -> {input_spec})"
            )
        for i in self._numeric:
            columns |= {
                f"_mean_{i}": f"preprocessing.scaler_mean[{i}]",
                f"_scale_{i}": f"preprocessing.scaler_scale[{i}]",
                f"_low_{i}": f"_numeric[{i}].observed_min",
                f"_high_{i}": f"_numeric[{i}].observed_max",
                **{
                    f"_slope_{i}_{k}": f"{coefficients}[{k}][{i}]"
                    for k in self._classes
                },
            }
        for j in self._categorical:
            slot = " + ".join(
                [
                    str(len(self._numeric)),
                    *(f"size({options}[{prev_j}])" for prev_j in range(j)),
                    "at",
                ]
            )
            fields = ", ".join(
                [
                    f"{slot} AS slot",
                    *(
                        f"{coefficients}[{k}][{slot}] AS term_{k}"
                        for k in self._classes
                    ),
                ]
            )
            entries = f"transform({options}[{j}], (level, at) -> struct({fields}))"
            columns[f"_levels_{j}"] = f"map_from_arrays({options}[{j}], {entries})"
        return columns

    def _softmax_steps(self) -> list[dict[str, str]]:
        """Return the projections that compute a request's predicted class. Each step depends on the earlier ones."""

        def logit_sql(k: int) -> str:
            terms = [f"_slope_{i}_{k} * _value_{i}" for i in self._numeric]
            return " + ".join(
                [
                    f"_intercept_{k}",
                    *terms,
                    *(f"_level_{j}.term_{k}" for j in self._categorical),
                ]
            )

        logits, weights = (
            [f"_{kind}_{k}" for k in self._classes] for kind in ("logit", "weight")
        )
        return [
            {
                f"_value_{i}": f"try_divide({name} - _mean_{i}, _scale_{i})"
                for i, name in self._numeric.items()
            }
            | {
                f"_level_{j}": f"_levels_{j}[string({name})]"
                for j, name in self._categorical.items()
            },
            {
                "_is_scored": " AND ".join(
                    ["_classes IS NOT NULL", *self._acceptance_tests()]
                )
            }
            | {logits[k]: logit_sql(k) for k in self._classes},
            {"_top": f"greatest({', '.join(logits)})"},
            # Subtract the maximum logit so that exp() cannot overflow, however large the logits are.
            {
                weights[
                    k
                ]: f"if({logits[k]} = _top, 1, nanvl(exp({logits[k]} - _top), 0))"
                for k in self._classes
            },
            {
                "_top_chance": f"1 / ({' + '.join(weights)})",
                "_best": f"CASE 1D {' '.join(f'WHEN {weights[k]} THEN {k}' for k in self._classes)} END",
            },
        ]

    def _acceptance_tests(self) -> list[str]:
        return [
            *map(is_finite, self._numeric.values()),
            *(f"_level_{j} IS NOT NULL" for j in self._categorical),
        ]

    def _is_outside(self, i: int) -> str:
        return f"({self._numeric[i]} < _low_{i} OR {self._numeric[i]} > _high_{i})"

    def _problems(self) -> str:
        inputs = [(f"_numeric[{i}]", NOT_FINITE_MESSAGE) for i in self._numeric]
        inputs += [
            (f"_categorical[{j}]", UNSUPPORTED_CATEGORY_MESSAGE)
            for j in self._categorical
        ]
        problem_exprs = (
            f"if({is_valid}, NULL, struct({spec}.name AS feature_name, format_string('{template}', {spec}.label) AS message))"
            for is_valid, (spec, template) in zip(self._acceptance_tests(), inputs)
        )
        return f"array_compact({_array_sql(problem_exprs)})"

    def _warnings(self) -> str:
        out_of_range_exprs = (
            f"if({self._is_outside(i)}, struct(_numeric[{i}] AS input, {name} AS value), NULL)"
            for i, name in self._numeric.items()
        )
        return f"""transform(array_compact({_array_sql(out_of_range_exprs)}), found -> struct(
            found.input.name AS feature_name,
            found.value AS feature_value,
            found.input.observed_min AS observed_min,
            found.input.observed_max AS observed_max,
            format_string('{OUT_OF_RANGE_MESSAGE}', found.input.label, found.input.unit,
                format_number(found.input.observed_min, '0.0'), format_number(found.input.observed_max, '0.0')
            ) AS message))"""

    def _contributions(self) -> str:
        """Return SQL for the encoded features with the largest absolute contribution to the predicted class's logit.

        Ties are broken by feature order. Inactive one-hot indicators contribute 0, so only those in the first
        ``top_n`` slots can appear in the result.
        """

        def term_sql(slot: int | str, value: str) -> str:
            return f"struct({slot} AS slot, {value} AS value)"

        active_slots = [f"_level_{j}.slot" for j in self._categorical]
        terms = [
            *(term_sql(i, f"_value_{i}") for i in self._numeric),
            *(term_sql(slot, "1D") for slot in active_slots),
        ]
        terms += [
            f"if({slot} < size(_names) AND {slot} NOT IN ({', '.join(['-1', *active_slots])}), {term_sql(slot, '0D')}, NULL)"
            for slot in range(len(self._numeric), self.top_n)
        ]
        contribution = "_coefficients[_best][term.slot] * term.value"
        ranked_terms = f"""sort_array(transform(array_compact({_array_sql(terms)}),
            term -> struct(-abs({contribution}) AS rank, term.slot AS slot, {contribution} AS amount)))"""
        return f"""transform(slice({ranked_terms}, 1, {self.top_n}), term -> struct(
            _names[term.slot] AS feature_name,
            term.amount AS contribution,
            if(term.amount >= 0, 'supports', 'pulls against') AS direction))"""


def explode_entries(scored_df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``problems``, ``warnings`` or ``contributions`` to one row per entry, with its fields and ``place``."""
    # An inner explode would add a filter on the array, into which Spark inlines the entire scoring expression.
    exploded_df = scored_df.selectExpr("*", f"posexplode_outer({array_col})").filter(
        "pos IS NOT NULL"
    )
    return exploded_df.selectExpr(
        f"* EXCEPT ({array_col}, pos, col)", "pos + 1 AS place", "col.*"
    )


def rank_classes(scored_df: DataFrame) -> DataFrame:
    """Return one row per scored request and ``class_name``, with its ``probability`` and 1-based rank as ``place``."""
    entries = "transform(probabilities, (chance, k) -> struct(-chance AS rank, k, classes[k] AS name, chance))"
    return scored_df.select(
        "*", F.posexplode(F.expr(f"sort_array({entries})"))
    ).selectExpr(
        "* EXCEPT (probability, pos, col)",
        "col.name AS class_name",
        "col.chance AS probability",
        "pos + 1 AS place",
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
