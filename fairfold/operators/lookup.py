"""Helpers for collecting small tables with a row limit and joining them to large tables."""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairfold.errors import TooLargeError
from fairfold.functions.columns import quoted, row_salt_sql
from fairfold.sources.scratch import materialize, get_stored_bytes

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_BYTES = 8 * 2**20
NUM_SALTS = 64


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raise ``TooLargeError`` rather than truncate if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooLargeError(f"more than {limit} {description}")
    return collected


def to_arrow_table(records: Sequence[Sequence[Any]], schema: StructType) -> pa.Table:
    """Convert records to an Arrow table matching the given Spark schema."""
    columns = zip(*records) if records else [[]] * len(schema)
    return pa.table(dict(zip(schema.names, columns)), to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, records: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(records, struct_type), struct_type)


class LookupTable:
    """A table with one row per join key, for joining to data whose keys may be heavily skewed.

    The table is materialized, unless it is a local relation, and its size is measured once. A small table is broadcast
    to avoid a shuffle. Otherwise the join is salted: each lookup row is replicated ``NUM_SALTS`` times to spread hot
    keys across partitions. With no key columns, the table must have a single row, which is joined to every input row.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str]):
        self.on = list(on)
        self.table = lookup_df if lookup_df.isLocal() else materialize(lookup_df)
        n_bytes = (
            lookup_df.toArrow().nbytes
            if lookup_df.isLocal()
            else get_stored_bytes(self.table)
        )
        self.is_broadcast = n_bytes <= MAX_BROADCAST_BYTES

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table's non-key columns to ``rows`` using null-safe key equality."""
        key_aliases = {
            name: f"_lookup_{position}" for position, name in enumerate(self.on)
        }
        lookup_df = self.table.withColumnsRenamed(key_aliases)
        join_conditions = [
            f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
        ]
        if self.is_broadcast:
            lookup_df = F.broadcast(lookup_df)
        else:
            rows = rows.selectExpr(
                "*", f"int(pmod({row_salt_sql(rows)}, {NUM_SALTS})) AS _salt"
            )
            lookup_df = lookup_df.selectExpr(
                "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _lookup_salt"
            )
            join_conditions.append("_salt = _lookup_salt")
        joined_df = rows.join(
            lookup_df, F.expr(" AND ".join(join_conditions) or "true"), how
        )
        return joined_df.drop("_salt", "_lookup_salt", *key_aliases.values())
