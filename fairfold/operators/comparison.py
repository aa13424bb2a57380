"""Comparison of two versions of a result within a numeric tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.functions.formulas import nan_to_null
from fairfold.functions.json_documents import TOLERANCE, explode_json_nodes


def compare_values(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    value_col: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the keys on which two DataFrames differ, with ``reason``, ``left_value`` and ``right_value``.

    The reason is 'only_left', 'only_right', 'one_missing' (null or NaN on one side) or 'changed'. A single
    aggregation both deduplicates rows and aligns the two sides, so the data is shuffled only once.
    """

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            *key,
            *named_exprs(is_left=str(is_left), compared=nan_to_null(quoted(value_col))),
        )

    aligned_df = (
        tag_side(left_df, True)
        .unionByName(tag_side(right_df, False))
        .groupBy(*key)
        .agg(
            *named_exprs(
                in_left="bool_or(is_left)",
                in_right="bool_or(NOT is_left)",
                left_value="max(compared) FILTER (WHERE is_left)",
                right_value="max(compared) FILTER (WHERE NOT is_left)",
            )
        )
    )
    reason = f"""CASE WHEN NOT in_right THEN 'only_left'
                      WHEN NOT in_left THEN 'only_right'
                      WHEN (left_value IS NULL) != (right_value IS NULL) THEN 'one_missing'
                      WHEN left_value != right_value AND abs(left_value - right_value) > double({tolerance})
                      THEN 'changed' END"""
    return aligned_df.select(
        *key, *named_exprs(reason=reason), "left_value", "right_value"
    ).filter("reason IS NOT NULL")


def compare_documents(
    df: DataFrame,
    key: Sequence[str],
    left_col: str,
    right_col: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Diff two JSON columns, returning one row with ``json_path`` and ``reason`` per outermost difference.

    Both documents are flattened to one row per value, and a single aggregation aligns them by path. For byte-identical
    documents only the root is shuffled, which is enough to tell whether they can be parsed.
    """
    # The digests distinguish rows that share a key, and ``n_copies`` restores exact duplicates after the aggregation.
    digests = [F.sha2(name, 256) for name in (left_col, right_col)]
    pair = F.named_struct(
        F.lit("key"), F.struct(*key), F.lit("digests"), F.array(*digests)
    )
    documents_df = df.select(
        pair.alias("pair"),
        F.posexplode(F.array(left_col, right_col)).alias("side", "document"),
    )
    aligned_df = (
        explode_json_nodes(documents_df, "document")
        .filter("node.position = 0 OR NOT pair.digests[0] <=> pair.digests[1]")
        .groupBy("pair", "node.path")
        .agg(
            *named_exprs(
                a="first(node) FILTER (WHERE side = 0)",
                b="first(node) FILTER (WHERE side = 1)",
                n_copies="int(count_if(side = 0))",
            )
        )
    )
    reason = f"""CASE WHEN 'unreadable' IN (a.kind, b.kind) THEN 'unreadable'
                      WHEN a.kind != b.kind THEN 'type'
                      WHEN a IS NULL OR b IS NULL OR a.value = b.value THEN NULL
                      WHEN a.kind = 'dict' THEN 'keys'
                      WHEN a.kind = 'list' THEN 'length'
                      WHEN a.kind != 'float' THEN 'value'
                      WHEN abs(double(a.value) - double(b.value)) > double('{tolerance}') THEN 'value' END"""
    preceding_window = "PARTITION BY pair ORDER BY a.position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        aligned_df.select("pair", "a", "n_copies", *named_exprs(reason=reason))
        .filter("reason IS NOT NULL")
        .select("*", *named_exprs(covered=f"max(a.last) OVER ({preceding_window})"))
        .filter("a.position > nvl(covered, -1)")
        .selectExpr(
            "pair.key.*", "inline(array_repeat(struct(a.json_path, reason), n_copies))"
        )
    )
