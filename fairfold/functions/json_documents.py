"""Strict parsing, canonicalization and diffing of schemaless JSON documents.

Spark's JSON readers accept trailing text, reject duplicate keys and cannot traverse arbitrary nesting, so
small Python helpers handle those cases on Arrow batches.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Absolute tolerance for numeric comparisons.
TOLERANCE = 1e-8

NODE_FIELDS = (
    "position int, last int, path string, json_path string, kind string, value string"
)
# Maximum nodes per output batch. Limits the nodes a task holds in memory to one batch plus one document.
NODES_PER_BATCH = 2**13

_PARSE_ERRORS = (TypeError, ValueError, RecursionError)


def parse_document(document: str | Column) -> Column:
    """Parse a JSON document into a variant, or null if it is invalid.

    Duplicate keys keep their last value. Only documents that Spark's parser rejects fall back to a Python UDF.
    """
    text = F.col(document) if isinstance(document, str) else document
    # Spark's parser ignores trailing text. To detect it, wrap the document in an array with its checksum as a
    # sentinel, which is parsed as the second element only if nothing follows the document.
    checksum = F.md5(text)
    items = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    ).cast("array<variant>")
    validated = F.filter(
        F.array(items),
        lambda arr: (F.size(arr) == 2) & (F.get(arr, 1).cast("string") == checksum),
    )
    parsed = F.get(F.get(validated, 0), 0)

    @F.pandas_udf("string")
    def normalize_json(texts: pd.Series) -> pd.Series:
        return texts.map(_tidy_text, na_action="ignore")

    return F.coalesce(
        parsed, F.try_parse_json(normalize_json(F.when(parsed.isNull(), text)))
    )


def member(variant: str, path: str, sql_type: str = "variant") -> str:
    """Return SQL that extracts a path such as ``artifact.assets`` from a variant; null if missing or not castable."""
    return f"try_variant_get({variant}, '$.{path}', '{sql_type}')"


def is_object(variant: str) -> str:
    """Return a SQL predicate that checks whether a variant is a JSON object. It never evaluates to null."""
    return f"(try_cast({variant} AS map<string, variant>) IS NOT NULL)"


def as_text(variant: str) -> str:
    """Return SQL that casts a variant to a string, or null if it is not a JSON string."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def as_number(variant: str) -> str:
    """Return SQL that casts a variant to a double, or null if it is not a JSON number."""
    return f"if(schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({variant} AS double), NULL)"


def canonical_json(document: str | Column) -> Column:
    """Serialize a document as compact JSON with recursively sorted keys. Duplicate keys keep their last value.

    Return null if the document is null, invalid, or not representable with UTF-8 text and finite doubles.
    """

    @F.pandas_udf("string")
    def canonicalize(texts: pd.Series) -> pd.Series:
        return texts.map(_canonicalize_json)

    return canonicalize(document)


def explode_json_nodes(rows: DataFrame, document: str) -> DataFrame:
    """Explode a document column into one row per JSON value, as a ``node`` struct with schema ``NODE_FIELDS``.

    An unparseable document produces a single node of ``kind`` 'unreadable'. Nodes are numbered in document order, and
    a node's subtree spans ``position`` through ``last``. ``path`` quotes keys and is therefore unique, unlike
    ``json_path``. ``value`` holds the sorted keys of an object, or the length of an array.
    """
    node_type = StructType.fromDDL(NODE_FIELDS)
    schema = (
        StructType(list(rows.drop(document).schema)).add("node", node_type).toNullable()
    )
    return rows.mapInArrow(
        partial(_iter_node_batches, document, to_arrow_type(node_type)), schema
    )


def diff_json_strings(
    left: str | None, right: str | None, tolerance: float = TOLERANCE
) -> list[dict[str, str]]:
    """Diff two small documents without Spark, returning ``json_path`` and ``reason`` for each outermost difference."""
    try:
        documents = [
            json.loads(text, parse_int=float, parse_constant=_reject_json_constant)
            for text in (left, right)
        ]
        diffs = [] if left == right else list(_walk(*documents, "$", tolerance))
    except _PARSE_ERRORS:
        diffs = [("$", "unreadable")]
    return [{"json_path": path, "reason": reason} for path, reason in diffs]


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _tidy_text(text: str | None) -> str | None:
    def parse_finite_float(literal: str) -> float | str:
        return float(literal) if math.isfinite(float(literal)) else literal

    try:
        return json.dumps(
            json.loads(
                text,
                parse_float=parse_finite_float,
                parse_constant=_reject_json_constant,
            )
        )
    except _PARSE_ERRORS:
        return None


def _canonicalize_json(text: str | None) -> str | None:
    try:
        document = json.loads(text, parse_constant=_reject_json_constant)
        canonical = json.dumps(
            document,
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
            allow_nan=False,
        )
        return canonical.encode().decode()
    except _PARSE_ERRORS:
        return None


def _iter_node_batches(
    document: str, node_type: pa.DataType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_nodes = (
            (row, node)
            for row, text in enumerate(batch[document])
            for node in _flatten_json(text.as_py())
        )
        for chunk in batched(row_nodes, NODES_PER_BATCH):
            rows, nodes = zip(*chunk)
            yield batch.drop_columns(document).take(pa.array(rows)).append_column(
                "node", pa.array(nodes, node_type)
            )


def _flatten_json(text: str | None) -> list[tuple]:
    nodes = []

    def visit(item: Any, path: str, json_path: str) -> None:
        position = len(nodes)
        nodes.append(None)
        value = item
        if isinstance(item, dict):
            value = sorted(item)
            for key, child in item.items():
                escaped_key = key.encode(errors="backslashreplace").decode()
                visit(child, path + json.dumps(key), f"{json_path}.{escaped_key}")
        elif isinstance(item, list):
            value = len(item)
            for index, child in enumerate(item):
                visit(child, f"{path}[{index}]", f"{json_path}[{index}]")
        nodes[position] = (
            position,
            len(nodes) - 1,
            path,
            json_path,
            type(item).__name__,
            json.dumps(value),
        )

    try:
        visit(
            json.loads(text, parse_int=float, parse_constant=_reject_json_constant),
            "$",
            "$",
        )
    except _PARSE_ERRORS:
        return [(0, 0, "$", "$", "unreadable", None)]
    return nodes


def _walk(
    left: Any, right: Any, path: str, tolerance: float
) -> Iterator[tuple[str, str]]:
    match left, right:
        case dict(), dict() if left.keys() != right.keys():
            yield path, "keys"
        case dict(), dict():
            for key, value in left.items():
                escaped_key = key.encode(errors="backslashreplace").decode()
                yield from _walk(value, right[key], f"{path}.{escaped_key}", tolerance)
        case list(), list() if len(left) != len(right):
            yield path, "length"
        case list(), list():
            for index, pair in enumerate(zip(left, right)):
                yield from _walk(*pair, f"{path}[{index}]", tolerance)
        case float(), float():
            if abs(left - right) > tolerance:
                yield path, "value"
        case _ if type(left) is not type(right):
            yield path, "type"
        case _ if left != right:
            yield path, "value"
