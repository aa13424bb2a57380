"""Input table definitions: declared schemas, keys, and batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fairfold.operators.cleaning import require_columns


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A Parquet file or folder at ``<data_dir>/<name>.parquet``.

    If ``repeats`` is set, a row may have been delivered more than once; rows with the same key are exact duplicates.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    repeats: bool = False

    def scan(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read the key and the given columns (all by default), without deduplicating."""
        selected_columns = list(dict.fromkeys([*self.key, *(columns or self.columns)]))
        df = spark.read.parquet(f"{data_dir}/{self.name}.parquet")
        require_columns(df, selected_columns, self.name)
        return df.selectExpr(*selected_columns)

    def read(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Like :meth:`scan`, but with one row per key. Any number of duplicates is combined before the shuffle."""
        df = self.scan(spark, data_dir, *columns)
        return df.distinct() if self.repeats else df

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Stream the table's files as they arrive, using the declared schema."""
        # The file source accepts only folders and globs; using a glob lets the path also be a single file.
        pattern = f"{data_dir}/{{{self.name}}}.parquet"
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(to_ddl(self.columns)).parquet(pattern)


CALL_COLUMNS = {
    "age": "bigint",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "contact_month": "string",
    "day_of_week": "string",
    "duration": "bigint",
    "campaign": "bigint",
    "pdays": "bigint",
    "previous": "bigint",
    "poutcome": "string",
    "emp_var_rate": "double",
    "cons_price_idx": "double",
    "cons_conf_idx": "double",
    "euribor3m": "double",
    "nr_employed": "double",
    "y": "string",
}

MEASUREMENT_COLUMNS = (
    "bill_length_mm",
    "bill_depth_mm",
    "flipper_length_mm",
    "body_mass_g",
)
BIRD_CATEGORICAL_COLUMNS = ("island", "sex", "survey_year")
BIRD_COLUMNS = {
    "species": "string",
    "island": "string",
    **dict.fromkeys(MEASUREMENT_COLUMNS, "double"),
    "sex": "string",
    "survey_year": "int",
}

CAMPAIGN_CONTACTS = Table(
    "campaign_contacts",
    {
        "contact_id": "bigint",
        "branch_id": "bigint",
        "loaded_at": "timestamp",
        **CALL_COLUMNS,
    },
    key=("contact_id",),
    repeats=True,
)
PLANNED_CONTACTS = Table(
    "planned_contacts",
    {
        "contact_id": "bigint",
        "loaded_at": "timestamp",
        **{
            name: sql_type
            for name, sql_type in CALL_COLUMNS.items()
            if name not in ("duration", "y")
        },
    },
    key=("contact_id",),
    repeats=True,
)
CONTACT_SCORES = Table(
    "contact_scores",
    {
        "contact_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp",
        "score": "double",
    },
    key=("model_name", "contact_id"),
    repeats=True,
)
SOURCE_FILES = Table(
    "source_files",
    {
        "file_id": "bigint",
        "file_kind": "string",
        "file_name": "string",
        "received_at": "timestamp",
        "payload": "binary",
        "min_bytes": "bigint",
        "expected_sha256": "string",
    },
    key=("file_id",),
    repeats=True,
)
SPECIMENS = Table(
    "specimens", {"specimen_id": "bigint", **BIRD_COLUMNS}, key=("specimen_id",)
)
MODEL_ARTIFACTS = Table(
    "model_artifacts",
    {"model_id": "bigint", "published_at": "timestamp", "artifact": "string"},
    key=("model_id",),
)
SCORE_REQUESTS = Table(
    "score_requests",
    {
        "request_id": "bigint",
        "model_id": "bigint",
        "bird_id": "bigint",
        "requested_at": "timestamp",
        "received_at": "timestamp",
        **dict.fromkeys(MEASUREMENT_COLUMNS, "double"),
        **dict.fromkeys(BIRD_CATEGORICAL_COLUMNS, "string"),
    },
    key=("request_id",),
    repeats=True,
)
MATRIX_CATALOG = Table(
    "matrix_catalog",
    {
        "dataset": "string",
        "task": "string",
        "feature_names": "array<string>",
        "class_names": "array<string>",
    },
    key=("dataset",),
)
MATRIX_SAMPLES = Table(
    "matrix_samples",
    {
        "sample_id": "bigint",
        "dataset": "string",
        "features": "array<double>",
        "class_code": "int",
        "outcome": "double",
    },
    key=("sample_id",),
)
SAMPLE_PREDICTIONS = Table(
    "sample_predictions",
    {
        "sample_id": "bigint",
        "model_name": "string",
        "predicted_at": "timestamp",
        "predicted_code": "int",
        "predicted_value": "double",
    },
    key=("model_name", "sample_id"),
    repeats=True,
)
REPORT_PAGES = Table(
    "report_pages",
    {
        "report_id": "bigint",
        "source_commit": "string",
        "source_tree": "string",
        "notebook_path": "string",
        "notebook_sha256": "string",
        "input_url": "string",
        "input_sha256": "string",
        "tool_versions": "array<struct<tool string, tool_version string>>",
        "alt_texts": "array<string>",
        "html": "string",
    },
    key=("report_id",),
)
WEB_PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)
EVIDENCE_BUNDLES = Table(
    "evidence_bundles",
    {
        "bundle_id": "bigint",
        "manifest": "string",
        "committed_metrics": "string",
        "rebuilt_metrics": "string",
    },
    key=("bundle_id",),
)
EVIDENCE_FILES = Table(
    "evidence_files",
    {"bundle_id": "bigint", "file_path": "string", "payload": "binary"},
    key=("bundle_id", "file_path"),
)
