"""Decision paths: the split conditions evaluated for each row from the root of a tree to its leaf."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.operators.lookup import LookupTable


def trace_decision_paths(
    df: DataFrame, features_col: str, nodes_df: DataFrame
) -> DataFrame:
    """Return one row per input row and visited node.

    Adds the columns of ``nodes_df``, a tree's node table, plus ``step_no``, ``feature_value`` and ``direction``.
    A leaf's number encodes its path, one bit per split, so rows are routed to their leaves first and only then
    exploded into steps.
    """
    node_lookup = LookupTable(nodes_df, ["node_no"])
    value_expr = f"get({quoted(features_col)}, feature)"
    routed_df = df.selectExpr("*", "1L AS node_no")
    for _ in range(node_lookup.table.agg(F.max("node_depth")).first()[0]):
        next_node_expr = (
            f"coalesce(2 * node_no + int({value_expr} > threshold), node_no) AS node_no"
        )
        routed_df = node_lookup.attach(routed_df, "left").selectExpr(
            *map(quoted, df.columns), next_node_expr
        )

    path_expr = "transform(sequence(length(bin(node_no)) - 1, 0), above -> shiftright(node_no, above))"
    return node_lookup.attach(
        routed_df.withColumn("node_no", F.explode(F.expr(path_expr)))
    ).select(
        "*",
        *named_exprs(
            step_no="node_depth + 1",
            feature_value=value_expr,
            direction="CASE feature_value <= threshold WHEN true THEN 'left' WHEN false THEN 'right' END",
        ),
    )
