"""Build a file inventory for a folder of bundles, record it in manifests, and detect later changes.

Inventories and expected entries share the columns ``bundle_id``, ``file_path``, ``sha256`` and ``n_bytes``. A path may
have multiple expected entries, and an entry with null ``n_bytes`` is not checked for size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.errors import VerificationError
from fairfold.functions.columns import named_exprs
from fairfold.operators.lookup import LookupTable
from fairfold.sources.bulky_rows import ROW_LOCATION_COLUMNS, filter_by_location
from fairfold.sources.loose_files import hash_files, with_path_errors, write_files

FILE_KEY = ["bundle_id", "file_path"]
INVENTORY_VERSION = 1
# Larger manifests are split into parts of about this many files, so no single task holds an entire large bundle.
MANIFEST_FILES = 50_000
MANIFEST_SCHEMA = (
    "bundle_id bigint, files array<struct<bytes bigint, path string, sha256 string>>"
)


def write_bundle_files(payloads_df: DataFrame, folder: str) -> DataFrame:
    """Write stored payloads to ``<bundle_id>/<file_path>`` and return the skipped rows, with the reason in ``fault``."""
    full_path_sql = "concat(bundle_id, '/', file_path)"
    paths_df = payloads_df.filter("payload IS NOT NULL").select(
        *FILE_KEY, *ROW_LOCATION_COLUMNS, *named_exprs(full_path=full_path_sql)
    )
    validated_df = with_path_errors(paths_df, "full_path", folder)
    write_files(
        filter_by_location(
            payloads_df, validated_df.filter("fault IS NULL")
        ).withColumn("file_path", F.expr(full_path_sql)),
        folder,
    )
    no_payload_df = payloads_df.filter("payload IS NULL").selectExpr(
        *FILE_KEY, "'no_payload' AS fault"
    )
    return no_payload_df.union(
        validated_df.filter("fault IS NOT NULL").select(no_payload_df.columns)
    )


def build_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Hash every file under a folder in place.

    A subfolder with an integer name is treated as the bundle with that id. All other files have a null ``bundle_id``
    and a path relative to ``folder``.
    """
    top_dir_sql = "substring_index(file_path, '/', 1)"
    bundle_id_sql = f"try_cast({top_dir_sql} AS bigint)"
    return hash_files(spark, folder).select(
        *named_exprs(
            bundle_id=f"if(startswith(file_path, concat({bundle_id_sql}, '/')), {bundle_id_sql}, NULL)",
            file_path=f"nvl2(bundle_id, substring(file_path, length({top_dir_sql}) + 2), file_path)",
        ),
        "sha256",
        "n_bytes",
    )


def write_manifests(inventory_df: DataFrame, folder: str) -> None:
    """Write ``<bundle_id>.json``, or ``unbundled.json``, with the path, digest and size of each of its files.

    Further parts of a large manifest are named ``<bundle_id>.<part>.json``.
    """
    hashed_df = inventory_df.filter("sha256 IS NOT NULL")
    part_counts = LookupTable(
        hashed_df.groupBy("bundle_id").agg(
            *named_exprs(n_parts=f"ceil(count(*) / {MANIFEST_FILES})")
        ),
        ["bundle_id"],
    )
    entry_sql = "struct(n_bytes AS bytes, file_path AS path, sha256) AS entry"
    manifests_df = (
        part_counts.attach(hashed_df)
        .groupBy(
            "bundle_id",
            "n_parts",
            *named_exprs(part="pmod(xxhash64(file_path), n_parts)"),
        )
        .agg(
            *named_exprs(
                files=f"sort_array(collect_list(struct(file_path, {entry_sql}))).entry"
            )
        )
        .select(
            *named_exprs(
                file_path="concat_ws('.', nvl(string(bundle_id), 'unbundled'), string(nullif(part, 0)), 'json')",
                payload=f"binary(to_json(struct(bundle_id, files, n_parts, part, {INVENTORY_VERSION} AS schema_version)))",
            )
        )
    )
    write_files(manifests_df, folder)


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the expected entries written by :func:`write_manifests`. A corrupt manifest yields no entries."""
    entries_df = spark.read.json(folder, MANIFEST_SCHEMA, multiLine=True).selectExpr(
        "bundle_id", "inline(files)"
    )
    return entries_df.select(
        "bundle_id",
        *named_exprs(
            file_path="path", sha256="nvl(sha256, '')", n_bytes="nvl(bytes, -1)"
        ),
    )


def compare_inventory(inventory_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return one row per actual or expected path, with its actual ``n_bytes`` and ``sha256`` and a ``status``.

    The status is the first of 'missing', 'unlisted', 'hash_differs' and 'size_differs' that applies, or 'ok' if all
    expected entries match. A single aggregation both matches the two inputs and deduplicates the expected entries.
    """
    renamed_df = expected_df.select(
        *FILE_KEY, *named_exprs(stated_sha256="sha256", stated_bytes="n_bytes")
    )
    status_sql = """CASE WHEN max(sha256) IS NULL THEN 'missing'
                     WHEN count(stated_sha256) = 0 THEN 'unlisted'
                     WHEN min(stated_sha256) != max(sha256) OR max(stated_sha256) != max(sha256) THEN 'hash_differs'
                     WHEN min(stated_bytes) != max(n_bytes) OR max(stated_bytes) != max(n_bytes) THEN 'size_differs'
                     ELSE 'ok' END"""
    combined_df = inventory_df.unionByName(renamed_df, allowMissingColumns=True)
    return combined_df.groupBy(*FILE_KEY).agg(
        *named_exprs(n_bytes="max(n_bytes)", sha256="max(sha256)", status=status_sql)
    )


def require_unchanged(report_df: DataFrame) -> None:
    """Raise ``VerificationError`` for the first file that :func:`compare_inventory` found added, removed or modified."""
    if mismatch := report_df.filter("status != 'ok'").orderBy(*FILE_KEY).first():
        path = (
            mismatch.file_path
            if mismatch.bundle_id is None
            else f"{mismatch.bundle_id}/{mismatch.file_path}"
        )
        raise VerificationError(f"{path} is not as it was recorded: {mismatch.status}")
