"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.operators.lookup import LookupTable
from fairfold.operators.ordering import (
    DEFAULT_SEED,
    random_hash_sql,
    random_fraction_sql,
)
from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import materialize

# Higher rates are split into chunks, since a sum of Poisson draws is also Poisson. Chunks are repartitioned before they
# are exploded into copies, so a small, heavily upsampled source does not skew the work onto a few tasks.
MAX_CHUNK_RATE = 32
# At that rate, the probability of drawing more copies is far below double precision.
MAX_CHUNK_COPIES = 128
# Duplicate rows are aggregated to a count, then redistributed in batches of this size.
STACK_ROWS = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    budget: float | None = None,
    size: str = "length(text)",
) -> DataFrame:
    """Return each ``source`` with its total ``size``, its ``target_share`` of the mix, and the required ``rate``.

    ``weights`` gives the target proportions. Unlisted sources get a share of zero, and the weight of a source with no
    data is redistributed among the others. By default, a source's weight is its size to the power ``1 / temperature``.
    ``size`` is a SQL expression for a row's size. ``budget`` is the size of the mix and defaults to the input size.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [budget or 0, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and weights and budget finite and not negative"
        )
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    row_sizes = docs.selectExpr(
        "string(source) AS source", f"greatest(bigint({size}), 0) AS size"
    )
    source_sizes = row_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    sources = materialize(
        source_sizes.withColumn(
            "weight", F.when(F.col("size") > 0, weight).otherwise(0.0)
        )
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = (
        share
        * float((total_size or 0) if budget is None else budget)
        / F.greatest("size", F.lit(1))
    )
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replicate each row a Poisson number of times, with its source's rate as the mean, and shuffle all copies.

    ``rates`` is the output of :func:`compute_sampling_rates`, which is called with its defaults if omitted. The result
    has the input columns plus ``copy_no``, which distinguishes the copies of a row, and ``shuffle_key``, the sort key.
    Copy counts come from the inverse CDF at a hash of the seed, ``doc_id`` and ``text``, so retries are deterministic.

    A null source is treated as a regular source. Rows with a null id or text are sampled normally, but a source with no
    text at all is dropped. Texts are never truncated. Duplicate rows all count, and each is sampled and ordered
    independently. Ties on the sort key are broken by row hash, then ``copy_no``. Empty input gives empty output. The
    two new columns overwrite existing columns of the same name, and all other columns are preserved.
    """
    chunks = (compute_sampling_rates(docs) if rates is None else rates).filter(
        "rate > 0"
    )
    chunks = chunks.selectExpr(
        "source", f"ceil(rate / {MAX_CHUNK_RATE}) AS n_lots", "rate / n_lots AS mean"
    )
    max_copies_sql = f"least({MAX_CHUNK_COPIES}, int(mean + 12 * sqrt(mean)) + 16)"
    cdf_sql = f"""aggregate(
        sequence(1, {max_copies_sql}),
        named_struct('mass', exp(-mean), 'sums', array(exp(-mean))),
        (so_far, k) -> named_struct(
            'mass', so_far.mass * mean / k,
            'sums', array_append(so_far.sums, element_at(so_far.sums, -1) + so_far.mass * mean / k)),
        so_far -> so_far.sums)"""
    distributions = LookupTable(
        chunks.selectExpr("source", "n_lots", f"{cdf_sql} AS cumulative"), ["source"]
    )

    rows = docs.drop("copy_no", "shuffle_key").selectExpr(
        "struct(*) AS row",
        "string(source) AS source",
        "xxhash64(bigint(doc_id), string(text)) AS identity",
    )
    sampled = (
        distributions.attach(_disambiguate_duplicates(rows))
        .selectExpr("*", "explode(sequence(0, n_lots - 1)) AS lot")
        .selectExpr(
            "*", f"{random_fraction_sql(seed, 'copies', 'identity', 'lot')} AS chance"
        )
        .selectExpr(
            "row",
            "identity",
            "lot",
            "n_lots",
            "size(filter(cumulative, sum -> sum <= chance)) AS n_copies",
        )
    )
    if not distributions.table.filter("n_lots > 1").isEmpty():
        sampled = sampled.repartition(
            get_shuffle_partitions(docs.sparkSession), "identity", "lot"
        )
    copies = sampled.selectExpr(
        "*", "posexplode(array_repeat(true, n_copies)) AS (in_lot, is_copy)"
    )
    numbered = copies.selectExpr("row", "identity", "in_lot * n_lots + lot AS copy_no")
    keyed = numbered.selectExpr(
        "*", f"{random_hash_sql(seed, 'order', 'identity', 'copy_no')} AS shuffle_key"
    )
    return keyed.orderBy("shuffle_key", "identity", "copy_no").select(
        "row.*", "copy_no", "shuffle_key"
    )


def _disambiguate_duplicates(rows: DataFrame) -> DataFrame:
    """Make duplicate ``identity`` values unique by hashing each row's columns and its index among identical rows.

    Identical rows are aggregated to a count before the shuffle, so no single task has to number them all.
    """
    duplicate_ids = LookupTable(
        rows.groupBy("identity").count().filter("count > 1").select("identity"),
        ["identity"],
    )
    if duplicate_ids.table.isEmpty():
        return rows
    rekeyed = (
        duplicate_ids.attach(rows, "left_semi")
        .groupBy(*named_exprs(content="sha2(concat(to_json(row), string(row)), 256)"))
        .agg(*named_exprs(row="first(row)", source="first(source)", n_equal="count(*)"))
        .selectExpr(
            "*", f"explode(sequence(0L, n_equal - 1, {STACK_ROWS})) AS first_no"
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "content", "first_no")
        .selectExpr(
            "*",
            f"explode(sequence(first_no, least(first_no + {STACK_ROWS}, n_equal) - 1)) AS number",
        )
        .selectExpr("row", "source", "xxhash64(content, number) AS identity")
    )
    return duplicate_ids.attach(rows, "left_anti").union(rekeyed)
