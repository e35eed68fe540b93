"""Query plan inspection for estimating the cost of recomputing a DataFrame."""

from pyspark.sql import DataFrame


def get_plan_operators(df: DataFrame) -> set[str]:
    """Return the optimized plan's operator names, stopping at the source or the first node with multiple children."""
    plan = df._jdf.queryExecution().optimizedPlan()
    operators = set()
    while (n_children := plan.children().size()) > 0:
        operators.add(plan.nodeName())
        if n_children > 1:
            break
        plan = plan.children().head()
    return operators


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is read directly from storage, without a shuffle, join or Python stage."""
    return get_plan_operators(df) <= {"Project", "Filter", "Generate"}


def has_row_index(df: DataFrame) -> bool:
    """Return whether `df` is a Parquet scan that exposes `_metadata.row_index`, with only projections and filters."""
    metadata_cols = df._jdf.queryExecution().analyzed().metadataOutput()
    is_indexed = (
        metadata_cols.size() == 1
        and "row_index" in metadata_cols.head().dataType().catalogString()
    )
    return is_indexed and get_plan_operators(df) <= {"Project", "Filter"}


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the total input file size of a DataFrame that comes directly from a reader, without running a job."""
    return int(str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
