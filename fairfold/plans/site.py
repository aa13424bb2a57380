"""Publish the verified reports and the current model as a static site."""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.errors import VerificationError
from fairfold.functions.columns import named_exprs
from fairfold.operators import evidence
from fairfold.operators.artifacts import validate_artifacts
from fairfold.operators.lookup import LookupTable, create_local_df
from fairfold.operators.stock import FILE_KEY
from fairfold.plans.evidence import (
    BUILD_RECORD_VERSION,
    NULL_COMMIT_SHA,
    resolve_release_folder,
)
from fairfold.plans.portable import SPECIES_FORMAT
from fairfold.sources.bulky_rows import filter_by_location, with_row_location
from fairfold.sources.loose_files import hash_files, with_path_errors, write_files
from fairfold.sources.results import publish
from fairfold.sources.scratch import materialize
from fairfold.sources.tables import EVIDENCE_BUNDLES, EVIDENCE_FILES, MODEL_ARTIFACTS

__all__ = ["static_site_release"]

# Release layout, relative to the site root.
REPORTS_PATH = "bundles"
MANIFESTS_PATH = "manifests"
MODEL_PATH = "model.json"
MODEL_RECORD_PATH = "model-provenance.json"
BUILD_RECORD_PATH = "build-provenance.json"

PUBLIC_PATH_EXPR = f"concat('{REPORTS_PATH}/', bundle_id, '/', file_path)"
CONTENTS_COLUMNS = ["site_path", "file_role", "bundle_id", "n_bytes", "sha256"]


def static_site_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    commit: str = NULL_COMMIT_SHA,
    deploy: bool = False,
) -> DataFrame:
    """Write the page, figures and manifest of every verified bundle, plus the latest valid model, as static files.

    The output directory must be empty and outside the input directory. Writes the ``site`` directory alongside the
    ``contents`` and ``left_out`` tables. The site's build provenance records the source ``commit`` and the ``deploy``
    flag. Nothing is published unless the site, when read back, contains exactly the expected files and no notebooks.
    """
    release_dir = resolve_release_folder(
        spark, "static_site_release", data_dir, output_dir, commit
    )
    bundles_df = EVIDENCE_BUNDLES.read(spark, data_dir, "manifest")
    files_df = with_row_location(EVIDENCE_FILES.scan(spark, data_dir))
    digests_df = materialize(evidence.with_file_digests(files_df))
    bundle_status_df = materialize(
        evidence.resolve_public_paths(
            bundles_df, evidence.verify_bundles(bundles_df, digests_df)
        )
    )
    site_paths_df = bundle_status_df.selectExpr(
        "bundle_id", "page_path", "explode(file_paths) AS file_path"
    ).select(
        *FILE_KEY,
        *named_exprs(
            site_path=PUBLIC_PATH_EXPR,
            file_role="if(file_path = page_path, 'page', 'figure')",
        ),
    )

    with publish(spark, "static_site_release", release_dir) as run:
        checked_paths_df = with_path_errors(
            site_paths_df, "site_path", run.path("site")
        )
        path_errors_df = (
            checked_paths_df.filter("fault IS NOT NULL")
            .groupBy("bundle_id")
            .agg(*named_exprs(reason="min(fault)"))
        )
        rejected_df = bundle_status_df.filter("status != 'published'").select(
            "bundle_id", "status"
        )
        excluded_bundles = LookupTable(
            run.write("left_out", path_errors_df.union(rejected_df)), ["bundle_id"]
        )
        public_files_df = materialize(
            excluded_bundles.attach(checked_paths_df, "left_anti").join(
                digests_df, FILE_KEY
            )
        )

        manifests_df = excluded_bundles.attach(bundles_df, "left_anti").select(
            *named_exprs(
                site_path=f"concat('{MANIFESTS_PATH}/', bundle_id, '.json')",
                file_role="'manifest'",
            ),
            "bundle_id",
            *named_exprs(payload="binary(manifest)"),
        )
        json_files_df = manifests_df.union(
            _build_model_and_record_files(spark, data_dir, commit, deploy)
        )
        report_files_df = filter_by_location(files_df, public_files_df).select(
            *named_exprs(file_path=PUBLIC_PATH_EXPR), "payload"
        )
        write_files(
            report_files_df.union(json_files_df.select("site_path", "payload")),
            run.path("site"),
        )

        expected_df = public_files_df.select(CONTENTS_COLUMNS).union(
            evidence.with_file_digests(json_files_df).select(CONTENTS_COLUMNS)
        )
        return run.write(
            "contents", _verify_site_contents(run.path("site"), expected_df)
        )


def _build_model_and_record_files(
    spark: SparkSession, data_dir: str, commit: str, deploy: bool
) -> DataFrame:
    artifacts_df = MODEL_ARTIFACTS.read(spark, data_dir).selectExpr(
        "*", "binary(artifact) AS payload"
    )
    valid_df = validate_artifacts(artifacts_df, SPECIES_FORMAT).filter("status = 'ok'")
    latest_model = (
        valid_df.orderBy(F.desc("published_at"), F.desc("model_id"))
        .select("model_id", "payload")
        .first()
    )
    provenance = {
        BUILD_RECORD_PATH: {
            "commit": commit,
            "deploy": bool(deploy),
            "manifest_path": MANIFESTS_PATH,
            "provenance_path": latest_model and MODEL_RECORD_PATH,
            "report_path": REPORTS_PATH,
            "schema_version": BUILD_RECORD_VERSION,
        }
    }
    file_rows = []
    if latest_model:
        file_rows.append((MODEL_PATH, "model", None, bytes(latest_model.payload)))
        provenance[MODEL_RECORD_PATH] = {
            "model_id": latest_model.model_id,
            "sha256": hashlib.sha256(latest_model.payload).hexdigest(),
        }
    file_rows += [
        (path, "record", None, f"{json.dumps(record, indent=2)}\n".encode())
        for path, record in provenance.items()
    ]
    return create_local_df(
        spark,
        file_rows,
        "site_path string, file_role string, bundle_id bigint, payload binary",
    )


def _verify_site_contents(site_dir: str, expected_df: DataFrame) -> DataFrame:
    """Verify the written site against the expected files and return its listing as ``CONTENTS_COLUMNS``.

    Size and checksum are null for provenance records.
    """
    actual_df = hash_files(expected_df.sparkSession, site_dir).withColumnRenamed(
        "file_path", "site_path"
    )
    expected_digests_df = expected_df.drop("n_bytes").withColumnRenamed(
        "sha256", "expected_sha256"
    )
    contents_df = materialize(actual_df.join(expected_digests_df, "site_path", "full"))
    is_notebook = F.col("site_path").endswith(evidence.NOTEBOOK_SUFFIX)
    if invalid_file := contents_df.filter(
        is_notebook | F.expr("NOT sha256 <=> expected_sha256")
    ).first():
        raise VerificationError(
            f"{invalid_file.site_path} is missing from the site, altered, or not meant to be there"
        )
    masked_cols = {
        name: F.expr(f"if(file_role = 'record', NULL, {name})")
        for name in ("n_bytes", "sha256")
    }
    return contents_df.withColumns(masked_cols).select(CONTENTS_COLUMNS)
