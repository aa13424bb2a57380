"""SQL expression builders shared by several operators. Arguments and return values are SQL strings."""


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"coalesce(abs({value}) < double('Infinity'), false)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null so that aggregates skip it."""
    return f"nanvl({value}, NULL)"


def fraction_to_row_count(n_rows: str, fraction: str | float) -> str:
    """Convert a fraction of ``n_rows`` to a row count, multiplying in double precision and rounding up."""
    return f"ceil({n_rows} * double({fraction}))"


def ntile_from_rank(rank: str, n_rows: str, n_buckets: int) -> str:
    """Map a rank to its 1-based ``NTILE`` bucket. Buckets are contiguous and near-equal in size, larger ones first."""
    size = f"({n_rows} div {n_buckets})"
    remainder = f"({n_rows} % {n_buckets})"
    return f"""int(1 + CASE
        WHEN {rank} <= {remainder} * ({size} + 1) THEN ({rank} - 1) div ({size} + 1)
        ELSE ({rank} - 1 - {remainder}) div {size} END)"""


def pair_count(n_rows: str) -> str:
    """Count the unordered pairs among ``n_rows`` rows, as a double to avoid integer overflow."""
    return f"(double({n_rows}) * ({n_rows} - 1) / 2)"


def threshold_class(score: str, threshold: float = 0.5) -> str:
    """Binarize a score: 1 at or above the threshold, 0 below it, and null if the score is null or NaN."""
    return f"int({nan_to_null(score)} >= double({threshold}))"
