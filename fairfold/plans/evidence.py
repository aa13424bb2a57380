"""Jobs that publish executed reports as verifiable bundles and audit previously published bundles."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.errors import VerificationError
from fairfold.functions import html, json_documents
from fairfold.functions.columns import named_exprs
from fairfold.operators import evidence, stock
from fairfold.operators.comparison import compare_documents
from fairfold.sources import filesystem
from fairfold.sources.bulky_rows import filter_by_location, with_row_location
from fairfold.sources.results import (
    PUBLISHED_MARKER,
    Run,
    get_latest_run,
    resolve_output_folder,
    publish,
)
from fairfold.sources.scratch import materialize
from fairfold.sources.tables import (
    EVIDENCE_BUNDLES,
    EVIDENCE_FILES,
    REPORT_PAGES,
    WEB_PAGES,
)

__all__ = [
    "html_strip_head_scripts",
    "html_extract_images",
    "evidence_build",
    "evidence_verify",
    "evidence_publish",
    "manifest_asset_audit",
    "file_manifest",
    "evidence_folder_stocktake",
    "canonical_json",
    "tolerance_diff",
]

BUILD_RECORD_VERSION = 1
MANIFEST_PATH = "manifest.json"
BUILD_RECORD_PATH = "build.json"
# Placeholder SHA for builds that are not tied to a commit.
NULL_COMMIT_SHA = "0" * 40


def html_strip_head_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove script blocks from the head of every report and web page, leaving the body unchanged."""
    reports, web_pages = (
        table.read(spark, data_dir, "html")
        .toDF("page_id", "html")
        .withColumn("page_table", F.lit(table.name))
        for table in (REPORT_PAGES, WEB_PAGES)
    )
    html_col = F.col("html")
    return reports.union(web_pages).select(
        "page_table",
        "page_id",
        F.when(html.extract_head(html_col).isNull(), "no_head")
        .otherwise("ok")
        .alias("status"),
        html.count_head_scripts(html_col).alias("scripts_removed"),
        html.remove_head_scripts(html_col).alias("html"),
    )


def html_extract_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the figures embedded in each report as numbered, hashed assets. Writes the decoded ``figures``."""
    figures = F.inline(html.extract_embedded_figures(F.col("html"), F.col("alt_texts")))
    reports = REPORT_PAGES.read(spark, data_dir, "html", "alt_texts")
    with publish(spark, "html_extract_images", output_dir) as run:
        figures_df = run.write("figures", reports.select("report_id", figures))
    return evidence.with_file_digests(figures_df).select(
        "report_id", "figure_no", "asset_path", "sha256", "n_bytes", "alt"
    )


def evidence_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each valid report as a static page with hashed figure files and a manifest.

    Writes ``files`` and ``manifests``; invalid reports go to ``quarantine``. The run is published only after
    the written files have been verified against the written manifests.
    """
    bundles = materialize(evidence.build_bundles(REPORT_PAGES.read(spark, data_dir)))
    with publish(spark, "evidence_build", output_dir) as run:
        outputs = run.write_all(
            files=evidence.extract_bundle_files(bundles),
            manifests=bundles.filter("status = 'ok'").selectExpr(
                "report_id AS bundle_id", "manifest"
            ),
            quarantine=bundles.filter("status != 'ok'").select("report_id", "status"),
        )
        # Skip the notebook check: a report includes its notebook's digest but not the notebook itself.
        evidence.require_verified(
            evidence.verify_bundles(
                outputs["manifests"], outputs["files"], check_notebook=False
            )
        )
    return bundles.selectExpr(
        "report_id",
        "status",
        "html",
        "sha2(html, 256) AS sha256",
        "bigint(octet_length(html)) AS n_bytes",
        "array_size(figures) AS asset_count",
    )


def evidence_verify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Recompute each bundle's file digests and write a ``report`` of its first mismatch.

    With ``folder``, the files are hashed in place under ``<folder>/<bundle_id>``. With ``strict``, the job fails
    after publishing the report if any bundle fails verification.
    """
    bundles = EVIDENCE_BUNDLES.read(spark, data_dir, "manifest")
    files = _load_file_digests(spark, data_dir, folder)
    with publish(spark, "evidence_verify", output_dir) as run:
        report = run.write("report", evidence.verify_bundles(bundles, files))
    if strict:
        evidence.require_verified(report)
    return report


def resolve_release_folder(
    spark: SparkSession, job: str, data_dir: str, output_dir: str | None, commit: str
) -> str:
    """The output folder of a release, once it and the commit that the release will name are found acceptable."""
    if not re.fullmatch("[0-9a-f]{40}", commit):
        raise ValueError("commit must be 40 lower-case hexadecimal digits")
    folder = resolve_output_folder(spark, job, output_dir)
    if filesystem.is_within(
        spark, folder, data_dir
    ) or not filesystem.is_missing_or_empty(spark, folder):
        raise ValueError(
            "the output folder must be empty and must not lie inside the input"
        )
    return folder


def evidence_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    commit: str = NULL_COMMIT_SHA,
    deploy: bool = False,
) -> DataFrame:
    """Publish the page, figures and manifest of every verified bundle, excluding notebooks and all other files.

    The output folder must be empty and outside the input. Writes the ``report`` and the tables ``files``,
    ``manifests`` and ``build_records``, each with columns ``bundle_id``, ``file_path`` and ``payload``. A build record
    stores the ``commit`` that produced the public copy and the ``deploy`` flag.
    """
    folder = resolve_release_folder(
        spark, "evidence_publish", data_dir, output_dir, commit
    )
    bundles = EVIDENCE_BUNDLES.read(spark, data_dir, "manifest")
    files = with_row_location(EVIDENCE_FILES.scan(spark, data_dir))
    bundle_statuses = materialize(
        evidence.resolve_public_paths(bundles, evidence.verify_bundles(bundles, files))
    )
    public_bundles = bundle_statuses.filter("status = 'published'")
    public_file_keys = public_bundles.selectExpr(
        "bundle_id", "explode(file_paths) AS file_path"
    )
    build_record_expr = f"""to_json(struct(
        '{commit}' AS commit, {bool(deploy)} AS deploy, '{MANIFEST_PATH}' AS manifest_path, page_path,
        {BUILD_RECORD_VERSION} AS schema_version))"""

    def to_file_rows(df: DataFrame, path: str, content_expr: str) -> DataFrame:
        return df.selectExpr(
            "bundle_id", f"'{path}' AS file_path", f"binary({content_expr}) AS payload"
        )

    with publish(spark, "evidence_publish", folder) as run:
        copied_files = run.write_all(
            files=filter_by_location(
                files, files.join(public_file_keys, stock.FILE_KEY, "left_semi")
            ),
            manifests=to_file_rows(
                bundles.join(public_bundles, "bundle_id", "left_semi"),
                MANIFEST_PATH,
                "manifest",
            ),
            build_records=to_file_rows(
                public_bundles, BUILD_RECORD_PATH, build_record_expr
            ),
        )["files"]
        if not copied_files.filter(
            F.col("file_path").endswith(evidence.NOTEBOOK_SUFFIX)
        ).isEmpty():
            raise VerificationError("a notebook was about to be published")
        sizes = copied_files.groupBy("bundle_id").agg(
            *named_exprs(file_count="int(count(*))", total_bytes="sum(length(payload))")
        )
        return run.write(
            "report",
            bundle_statuses.drop("file_paths").join(sizes, "bundle_id", "left"),
        )


def manifest_asset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every figure listed in a manifest for path safety, existence, digest, size and meaningful alt text."""
    return evidence.audit_assets(
        EVIDENCE_BUNDLES.read(spark, data_dir, "manifest"),
        EVIDENCE_FILES.read(spark, data_dir),
    )


def file_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Record the SHA-256 and size of every file under ``folder`` (such as a dataset), or by default every stored file.

    All files are included, regardless of size or name. Writes the ``files`` table and JSON ``manifests`` that
    ``evidence_folder_stocktake`` can later verify the folder against.
    """
    with publish(
        spark, "file_manifest", _outside(spark, "file_manifest", output_dir, folder)
    ) as run:
        files = run.write("files", _load_file_digests(spark, data_dir, folder))
        stock.write_manifests(files, run.path("manifests"))
        return files


def evidence_folder_stocktake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    manifests: str | None = None,
    check: bool = False,
) -> DataFrame:
    """Hash a folder's files in place and report which are unlisted, missing or changed.

    Without a ``folder``, the stored payloads are first written as files under ``bundles``, and rows that cannot be
    written are listed in ``skipped``. The files are compared with ``manifests`` (the output of an earlier run of this
    job or ``file_manifest``), or by default with the input bundles' manifests. Writes the ``report`` and new, verified
    ``manifests``. With ``check``, nothing is written and the job fails if any file was added, removed or modified.
    """
    if check and not (folder and manifests):
        raise ValueError("check needs a folder and its manifests")
    expected_entries = _load_manifest_entries(
        spark, data_dir, manifests, required=not folder
    )
    if check:
        report = materialize(
            stock.compare_inventory(
                stock.build_inventory(spark, folder), expected_entries
            )
        )
        stock.require_unchanged(report)
        return report

    job = "evidence_folder_stocktake"
    with publish(spark, job, _outside(spark, job, output_dir, folder)) as run:
        folder = folder or _write_bundles(run, data_dir)
        inventory = stock.build_inventory(spark, folder)
        stock.write_manifests(inventory, run.path("manifests"))
        new_entries = stock.read_manifests(spark, run.path("manifests"))
        stock.require_unchanged(
            stock.compare_inventory(stock.build_inventory(spark, folder), new_entries)
        )
        return run.write(
            "report",
            stock.compare_inventory(
                inventory,
                inventory.limit(0) if expected_entries is None else expected_entries,
            ),
        )


def _load_file_digests(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return (
        stock.build_inventory(spark, folder)
        if folder
        else evidence.with_file_digests(EVIDENCE_FILES.read(spark, data_dir))
    )


def _outside(
    spark: SparkSession, job: str, output_dir: str | None, folder: str | None
) -> str:
    output_folder = resolve_output_folder(spark, job, output_dir)
    if folder and filesystem.is_within(spark, output_folder, folder):
        raise ValueError("the output must not lie inside the folder that is hashed")
    return output_folder


def _write_bundles(run: Run, data_dir: str) -> str:
    run.write(
        "skipped",
        stock.write_bundle_files(
            with_row_location(EVIDENCE_FILES.scan(run.spark, data_dir)),
            run.path("bundles"),
        ),
    )
    return run.path("bundles")


def _load_manifest_entries(
    spark: SparkSession, data_dir: str, manifests: str | None, required: bool
) -> DataFrame | None:
    if manifests:
        has_runs = filesystem.glob(spark, f"{manifests}/run-*/{PUBLISHED_MARKER}")
        return stock.read_manifests(
            spark,
            (
                get_latest_run(spark, manifests).path("manifests")
                if has_runs
                else manifests
            ),
        )
    if required or filesystem.exists(
        spark, f"{data_dir}/{EVIDENCE_BUNDLES.name}.parquet"
    ):
        return evidence.extract_manifest_entries(
            EVIDENCE_BUNDLES.read(spark, data_dir, "manifest")
        )
    return None


def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize each bundle's JSON documents so that equivalent documents have the same digest."""
    documents = EVIDENCE_BUNDLES.read(spark, data_dir).unpivot(
        "bundle_id", None, "document_name", "document"
    )
    canonicalized = documents.withColumn(
        "canonical", json_documents.canonical_json("document")
    )
    return canonicalized.selectExpr(
        "bundle_id", "document_name", "canonical", "sha2(canonical, 256) AS sha256"
    )


def tolerance_diff(
    spark: SparkSession, data_dir: str, *, tolerance: float = json_documents.TOLERANCE
) -> DataFrame:
    """List the differences between each bundle's committed and rebuilt metrics that exceed ``tolerance``."""
    metric_cols = ["committed_metrics", "rebuilt_metrics"]
    return compare_documents(
        EVIDENCE_BUNDLES.read(spark, data_dir, *metric_cols),
        ["bundle_id"],
        *metric_cols,
        tolerance,
    )
