"""Post-load validation reports: a summary and month coverage for the latest year."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.amounts import total
from tillbook.operators.profiles import (
    filter_latest_year,
    summarize_load,
    month_coverage,
)
from tillbook.schema import AREA, RELEASE
from tillbook.sources.exports import write_reports


@dataclass(frozen=True)
class Validation:
    """A ``summary`` row and the latest year's ``coverage`` in month order, per group of the ``by`` columns."""

    summary: DataFrame
    coverage: DataFrame
    by: Sequence[str] = ()

    def write(self, output_folder: str) -> "Validation":
        """Write the reports to the ``summary`` and ``coverage`` subfolders and return them as written."""
        reports = write_reports(
            {"summary": self.summary, "coverage": self.coverage}, output_folder
        )
        return Validation(**reports, by=self.by)

    def combined(self) -> DataFrame:
        """Join the summary onto every coverage row."""
        return self.coverage.join(
            self.summary.withColumn("year", col("latest_year")), [*self.by, "year"]
        )


def validate_table(sales_df: DataFrame) -> Validation:
    """Build the validation reports for an entire published table."""
    return Validation(
        summarize_load(sales_df),
        month_coverage(filter_latest_year(sales_df)).orderBy("month"),
    )


def validate_areas(target_df: DataFrame) -> Validation:
    """Build the validation reports for each area of a loaded target, including its release and a control total."""
    extra_aggs = [F.max(RELEASE).alias(RELEASE), total("sales").alias("control_sum")]
    latest_year_df = target_df.groupBy(AREA).agg(F.max("year").alias("year"))
    coverage_df = month_coverage(target_df, [AREA]).join(latest_year_df, [AREA, "year"])
    return Validation(
        summarize_load(target_df, [AREA], extra_aggs),
        coverage_df.orderBy(AREA, "month"),
        [AREA],
    )
