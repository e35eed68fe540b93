"""Format human-readable model comparison reports. The input has one row of `model` and `wer_percent` per model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    length,
    lit,
    row_number,
    rpad,
    when,
)

from speechprep.operators.scoring import BASELINE, baseline_value

# Text table layout: column headers and widths, the header separator, and the placeholder for null values.
COLUMN_WIDTHS = {"Model": 30, "WER (%)": 10, "Improvement": 15}
SEPARATOR_LINE = "-" * 60
NULL_PLACEHOLDER = "\N{EM DASH}"


def baseline_first(baseline: str = BASELINE) -> list[Column]:
    return [col("model") != baseline, col("model")]


def with_improvement(error_rates: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Add `improvement` over the baseline in percentage points; null for the baseline itself."""
    improvement = baseline_value("wer_percent", baseline=baseline) - col("wer_percent")
    return error_rates.withColumn(
        "improvement", when(col("model") != baseline, improvement)
    )


def _format_two_decimals(col_name: str) -> Column:
    return when(col(col_name).isNotNull(), format_string("%.2f", col_name))


def with_notes(error_rates: DataFrame) -> DataFrame:
    """Return `model`, `wer_percent` and a `notes` column that labels the baseline or states the improvement over it."""
    improvement_note = concat(
        lit("Improvement: "), _format_two_decimals("improvement"), lit("%")
    )
    notes = when(col("model") == BASELINE, "Baseline").otherwise(improvement_note)
    return with_improvement(error_rates).select(
        "model", "wer_percent", notes.alias("notes")
    )


def format_text_table(error_rates: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Render a fixed-width table as `line_no` and `line`. Long cells are not truncated and shift later columns."""

    def format_line(*cells):
        widths = (
            greatest(length(cell), lit(width))
            for cell, width in zip(cells, COLUMN_WIDTHS.values())
        )
        return concat_ws(
            " ", *(rpad(cell, width, " ") for cell, width in zip(cells, widths))
        )

    metrics = (
        coalesce(_format_two_decimals(name), lit(NULL_PLACEHOLDER))
        for name in ("wer_percent", "improvement")
    )
    header = error_rates.sparkSession.range(1, 3, numPartitions=1).select(
        col("id").cast("int").alias("line_no"),
        when(col("id") == 1, format_line(*map(lit, COLUMN_WIDTHS)))
        .otherwise(SEPARATOR_LINE)
        .alias("line"),
    )
    body = with_improvement(error_rates, baseline).select(
        row_number().over(Window.orderBy(*baseline_first(baseline))) + 2,
        format_line(col("model"), *metrics),
    )
    return header.union(body)
