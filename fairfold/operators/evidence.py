"""Build and verify evidence bundles: static reports with a manifest that lists every file and its digest.

``bundles_df`` has ``bundle_id`` and ``manifest``; ``files_df`` has ``bundle_id``, ``file_path`` and either ``payload``
or its ``sha256`` and ``n_bytes``. Payloads are hashed before the shuffle, so only digests are shuffled. The join key
is bundle and path together, which avoids skew from bundles with very many files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.errors import VerificationError
from fairfold.functions import html
from fairfold.functions.columns import named_exprs
from fairfold.functions.json_documents import (
    as_number,
    as_text,
    is_object,
    member,
    parse_document,
)

MANIFEST_VERSION = 1
PAGE_PATH = "report.html"
NOTEBOOK_SUFFIX = ".ipynb"
# Default alt text that notebook exporters insert for figures without one.
PLACEHOLDER_ALT = "no description has been provided for this image"
# Expected length, in hex digits, of each digest a report must provide.
DIGEST_LENGTHS = {
    "source_commit": 40,
    "source_tree": 40,
    "notebook_sha256": 64,
    "input_sha256": 64,
}

# Check numbers, in order of precedence. Asset checks follow, numbered from 1.
_SHAPE = -3
_NOTEBOOK = -2
_PAGE = -1
_ASSET_LIST = 0


def with_file_digests(files_df: DataFrame) -> DataFrame:
    """Replace ``payload``, if present, with its ``sha256`` and ``n_bytes``; both are null for a null payload."""
    if "payload" not in files_df.columns:
        return files_df
    return files_df.selectExpr(
        "* EXCEPT (payload)",
        "sha2(payload, 256) AS sha256",
        "bigint(octet_length(payload)) AS n_bytes",
    )


def build_bundles(reports_df: DataFrame) -> DataFrame:
    """Return a ``status`` per ``report_id`` and, when it is 'ok', the static ``html``, ``figures`` and ``manifest``."""
    has_invalid_digest = " OR ".join(
        rf"({name} RLIKE r'\A[0-9a-f]{{{length}}}\z') IS NOT TRUE"
        for name, length in DIGEST_LENGTHS.items()
    )
    status = f"""CASE WHEN page IS NULL THEN 'no_head'
                      WHEN exists(figures, figure -> figure.payload IS NULL) THEN 'bad_image'
                      WHEN {has_invalid_digest} THEN 'bad_digest'
                      WHEN exists(figures, figure -> {_is_blank_or_placeholder_alt('figure.alt')}) THEN 'bad_alt'
                      ELSE 'ok' END"""
    tools = "array_sort(array_distinct(array_compact(coalesce(tool_versions.tool, array()))))"
    version = (
        "element_at(filter(tool_versions, entry -> entry.tool = tool), -1).tool_version"
    )
    manifest = f"""to_json(struct(
        struct(
            transform(figures, figure -> struct(
                figure.alt AS alt, octet_length(figure.payload) AS bytes,
                figure.asset_path AS path, sha2(figure.payload, 256) AS sha256)) AS assets,
            octet_length(html) AS bytes, '{PAGE_PATH}' AS path, sha2(html, 256) AS sha256) AS artifact,
        map_from_entries(transform({tools}, tool -> struct(tool, {version}))) AS environment,
        struct(input_sha256 AS sha256, input_url AS url) AS input,
        {MANIFEST_VERSION} AS schema_version,
        struct(
            source_commit AS commit, struct(notebook_path AS path, notebook_sha256 AS sha256) AS notebook,
            source_tree AS tree) AS source
    ), map('ignoreNullFields', 'false'))"""
    linked_html = html.link_embedded_figures(F.col("page"), F.col("figures"))
    return (
        reports_df.withColumn("page", html.remove_head_scripts(F.col("html")))
        .withColumn(
            "figures", html.extract_embedded_figures(F.col("page"), F.col("alt_texts"))
        )
        .withColumn("status", F.expr(status))
        .withColumn("html", F.when(F.expr("status = 'ok'"), linked_html))
        .select(
            "report_id",
            "status",
            "html",
            *named_exprs(
                figures="if(status = 'ok', figures, NULL)",
                manifest=f"if(status = 'ok', {manifest}, NULL)",
            ),
        )
    )


def extract_bundle_files(built_df: DataFrame) -> DataFrame:
    """Return one row per file (page and figures) for each 'ok' report from :func:`build_bundles`."""
    page = f"struct('{PAGE_PATH}' AS file_path, binary(html) AS payload)"
    figures = "transform(figures, figure -> struct(figure.asset_path AS file_path, figure.payload AS payload))"
    return built_df.filter("status = 'ok'").selectExpr(
        "report_id AS bundle_id", f"inline(concat(array({page}), {figures}))"
    )


def audit_assets(bundles_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the ``status`` of every entry in each manifest's asset list, regardless of other manifest errors."""
    entries_df = _parse_manifests(bundles_df).selectExpr(
        "bundle_id", f"posexplode({_assets_sql()}) AS (position, entry)"
    )
    return _verify_manifest_entries(entries_df, files_df).selectExpr(
        "bundle_id", "position + 1 AS asset_no", "path AS asset_path", "status"
    )


def verify_bundles(
    bundles_df: DataFrame, files_df: DataFrame, check_notebook: bool = True
) -> DataFrame:
    """Return 'ok' or the first failed check per bundle, in the order manifest, notebook, page, then each asset."""
    notebook = member("document", "source.notebook")
    artifact = member("document", "artifact")
    schema_error = f"""CASE
        WHEN NOT {is_object('document')} THEN 'unreadable'
        WHEN NOT {as_number(member('document', 'schema_version'))} <=> {MANIFEST_VERSION} THEN 'bad_version'
        WHEN NOT ({is_object(notebook)} AND {is_object(artifact)}) THEN 'incomplete' END"""
    has_assets = f"{member('document', 'artifact.assets')} IS NOT NULL"
    asset_list_error = (
        f"if({has_assets} AND {_assets_sql()} IS NULL, 'bad_asset_list', NULL)"
    )

    def check_sql(check_no: int | str, entry: str = "NULL", fault: str = "NULL") -> str:
        return f"struct({check_no} AS check_no, CAST({entry} AS variant) AS entry, string({fault}) AS fault)"

    base_checks = [
        check_sql(_SHAPE, fault=schema_error),
        check_sql(_PAGE, artifact),
        check_sql(_ASSET_LIST, fault=asset_list_error),
    ]
    base_checks += [check_sql(_NOTEBOOK, notebook)] if check_notebook else []
    asset_checks = f"transform(coalesce({_assets_sql()}, array()), (asset, position) -> {check_sql('position + 1', 'asset')})"
    checks_df = _parse_manifests(bundles_df).selectExpr(
        "bundle_id", f"inline(concat(array({', '.join(base_checks)}), {asset_checks}))"
    )

    is_missing = "status IN ('path_escapes', 'missing')"
    fault = f"""CASE
        WHEN check_no = {_NOTEBOOK} AND {is_missing} THEN 'notebook_missing'
        WHEN check_no = {_NOTEBOOK} AND status = 'hash_differs' THEN 'notebook_hash'
        WHEN check_no = {_PAGE} AND {is_missing} THEN 'page_missing'
        WHEN check_no = {_PAGE} AND status = 'hash_differs' THEN 'page_hash'
        WHEN check_no = {_PAGE} AND status = 'size_differs' THEN 'page_size'
        WHEN check_no > {_ASSET_LIST} AND status != 'ok' THEN 'bad_asset'
        ELSE fault END"""
    return (
        _verify_manifest_entries(checks_df, files_df)
        .withColumn("fault", F.expr(fault))
        .groupBy("bundle_id")
        .agg(
            *named_exprs(
                first="min(struct(check_no, fault, status)) FILTER (WHERE fault IS NOT NULL)"
            )
        )
        .selectExpr(
            "bundle_id",
            "coalesce(first.fault, 'ok') AS status",
            "if(first.fault = 'bad_asset', first.check_no, NULL) AS asset_no",
            "if(first.fault = 'bad_asset', first.status, NULL) AS asset_status",
        )
    )


def extract_manifest_entries(bundles_df: DataFrame) -> DataFrame:
    """Return each manifest's notebook, page and asset entries in the schema used by :mod:`fairfold.operators.stock`.

    Entries whose path is not a string or escapes the bundle are dropped. ``n_bytes`` is null for the notebook.
    """
    base_entries = f"array({member('document', 'source.notebook')}, {member('document', 'artifact')})"
    entries_df = _parse_manifests(bundles_df).selectExpr(
        "bundle_id",
        f"posexplode(concat({base_entries}, nvl({_assets_sql()}, array())))",
    )
    expected_df = entries_df.select(
        "bundle_id",
        *named_exprs(
            path=as_text(member("col", "path")),
            sha256=f"nvl({as_text(member('col', 'sha256'))}, '')",
            n_bytes=f"if(pos > 0, nvl({as_number(member('col', 'bytes'))}, -1), NULL)",
        ),
    )
    # Drop null paths with explode: a filter would be pushed down and parse every manifest again.
    file_path = f"explode(array_compact(array({_normalize_path_sql('path')})))"
    return expected_df.select(
        "bundle_id", *named_exprs(file_path=file_path), "sha256", "n_bytes"
    )


def require_verified(verification_df: DataFrame) -> None:
    """Raise ``VerificationError`` for the first bundle, if any, that failed :func:`verify_bundles`."""
    failure = verification_df.filter("status != 'ok'").orderBy("bundle_id").first()
    if failure:
        raise VerificationError(
            f"bundle {failure.bundle_id} does not match its manifest: {failure.status}"
        )


def resolve_public_paths(
    bundles_df: DataFrame, verification_df: DataFrame
) -> DataFrame:
    """Return a ``status`` for each bundle in ``verification_df``: 'published' or the first rejection reason.

    Published bundles also get their ``page_path`` and ``file_paths``, the deduplicated page and figure paths.
    """
    asset_paths = (
        f"transform({_assets_sql()}, asset -> {as_text(member('asset', 'path'))})"
    )
    status = f"""CASE WHEN status != 'ok' THEN 'unverified'
                      WHEN written IS NULL THEN 'no_asset_list'
                      WHEN exists(written, path -> array_contains(split(path, '/'), '..')) THEN 'unsafe_path'
                      WHEN exists(stored, path -> endswith(path, '{NOTEBOOK_SUFFIX}')) THEN 'notebook'
                      ELSE 'published' END"""
    page_path = as_text(member("document", "artifact.path"))
    return (
        _parse_manifests(bundles_df)
        .selectExpr(
            "bundle_id", f"concat(array({page_path}), {asset_paths}) AS written"
        )
        .selectExpr(
            "*",
            f"array_distinct(transform(written, path -> {_normalize_path_sql('path')})) AS stored",
        )
        .join(verification_df, "bundle_id")
        .selectExpr("bundle_id", f"{status} AS status", "stored")
        .selectExpr(
            "bundle_id",
            "status",
            "if(status = 'published', stored, NULL) AS file_paths",
        )
        .selectExpr("*", "file_paths[0] AS page_path")
    )


def _parse_manifests(bundles_df: DataFrame) -> DataFrame:
    return bundles_df.select("bundle_id", parse_document("manifest").alias("document"))


def _assets_sql() -> str:
    return member("document", "artifact.assets", "array<variant>")


def _is_blank_or_placeholder_alt(alt: str) -> str:
    whitespace = r"[\s\x1c-\x1f]*+"
    return rf"({alt} RLIKE r'(?iU)\A{whitespace}({PLACEHOLDER_ALT})?{whitespace}\z') IS NOT FALSE"


def _normalize_path_sql(path: str) -> str:
    """Return SQL that resolves '.', '..' and repeated slashes in a path; null if it is absolute or escapes the root."""
    merge_expr = """CASE WHEN part IN ('', '.') THEN kept
                   WHEN part != '..' THEN array_append(kept, part)
                   WHEN size(kept) > 0 THEN slice(kept, 1, size(kept) - 1) END"""
    initial_value = f"CAST(if(startswith({path}, '/'), NULL, array()) AS array<string>)"
    return f"array_join(aggregate(split({path}, '/'), {initial_value}, (kept, part) -> {merge_expr}), '/')"


def _verify_manifest_entries(entries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Compare each manifest ``entry`` with the stored file it references, adding ``path`` and ``status``."""
    expected_df = entries_df.select(
        "*",
        *named_exprs(
            is_entry=is_object("entry"),
            path=as_text(member("entry", "path")),
            stated_sha256=as_text(member("entry", "sha256")),
            stated_bytes=as_number(member("entry", "bytes")),
            has_poor_alt=_is_blank_or_placeholder_alt(member("entry", "alt", "string")),
        ),
    )
    status = """CASE WHEN NOT is_entry THEN 'bad_entry'
                     WHEN path IS NOT NULL AND file_path IS NULL THEN 'path_escapes'
                     WHEN sha256 IS NULL THEN 'missing'
                     WHEN NOT stated_sha256 <=> sha256 THEN 'hash_differs'
                     WHEN NOT stated_bytes <=> n_bytes THEN 'size_differs'
                     WHEN has_poor_alt THEN 'bad_alt'
                     ELSE 'ok' END"""
    return (
        expected_df.selectExpr(
            "* EXCEPT (entry)", f"{_normalize_path_sql('path')} AS file_path"
        )
        .join(with_file_digests(files_df), ["bundle_id", "file_path"], "left")
        .withColumn("status", F.expr(status))
    )
