"""The three standard reports: trend, percentage change and rolling windows.

Each compares a few selected labels within every area and writes chart-ready tables to subfolders of an
output folder. The label filter is pushed down to the sales scan, leaving one timeline per area and
label; every table is derived by exploding those timelines. An area that cannot be analysed is listed in
``refused`` and does not block the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    bround,
    col,
    collect_list,
    count,
    desc_nulls_last,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    year,
)

from tillbook.functions.months import month_start
from tillbook.functions.ratios import correlation
from tillbook.operators.changes import pct_change_since
from tillbook.operators.comparisons import average_shares, with_shares
from tillbook.operators.growth import total_growth
from tillbook.operators.rolling import DEFAULT_WINDOW_LENGTHS, trailing_means, trend
from tillbook.operators.series import (
    SERIES_TIMELINE,
    lag_month,
    pivot_labels,
    select_labels,
    build_timelines,
    explode_observations,
    explode_months,
    yearly_values,
)
from tillbook.schema import AMOUNT_TYPE, AREA, DATE, LABEL, SERIES, TOTAL_TYPE
from tillbook.sources.exports import write_reports
from tillbook.storage import checkpoint_to_storage


@dataclass(frozen=True)
class Report:
    """Report output: the written ``tables`` by name, and all metrics in one long-format table, ``figures``."""

    tables: dict[str, DataFrame]
    figures: DataFrame


def write_trend_report(
    sales_df: DataFrame, total_label: str, labels: Sequence[str], output_folder: str
) -> Report:
    """Write the total with its 12-observation rolling mean, and monthly, annual and growth tables for ``labels``."""
    series_df, rejected_df = _split_eligible_areas(
        sales_df, [total_label, *labels], all_required=False
    )
    monthly_df = explode_observations(series_df.where(col(LABEL).isin(*labels))).select(
        *SERIES, DATE, "sales"
    )
    annual_df = yearly_values(monthly_df)
    tables = {
        "total": trend(series_df.where(col(LABEL) == total_label)),
        "monthly": pivot_labels(monthly_df, [AREA, DATE], "sales", labels),
        "annual": pivot_labels(annual_df, [AREA, "year"], "yearly_sales", labels),
        "growth": total_growth(monthly_df).repartition(AREA),
        "refused": rejected_df,
    }
    written = _write_tables(tables, output_folder)
    sections = {
        "total": written["total"].withColumnRenamed(DATE, "period"),
        "monthly": monthly_df.withColumnRenamed(DATE, "period"),
        "annual": annual_df.withColumns(
            {"period": month_start("year"), "sales": col("yearly_sales")}
        ),
        "growth": written["growth"].withColumn("period", month_start("last_year")),
    }
    metrics_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("report", lit(name)) for name, df in sections.items()),
    )
    columns = [AREA, "report", "period", LABEL, "sales", "rolling_12", "growth_pct"]
    return Report(written, metrics_df.select(*columns))


def write_change_report(
    sales_df: DataFrame, labels: Sequence[str], output_folder: str
) -> Report:
    """Write month-over-month change, share of combined sales, and correlation for two or more labels.

    The ``correlation`` table covers every pair of labels; ``figures`` repeats the first pair's on every row.
    """
    labels = list(dict.fromkeys(labels))
    if len(labels) < 2:
        raise ValueError("A percentage-change report needs at least two labels")
    series_df, rejected_df = _split_eligible_areas(sales_df, labels, all_required=True)
    changes_df = _align_on_shared_dates(
        series_df, pct_change_since(lag_month()).alias("change_pct")
    )
    shares_df = with_shares(changes_df, [AREA]).withColumn(
        "avg_share_pct", bround("avg_share_pct", 2)
    )
    panel_df = checkpoint_to_storage(shares_df).repartition(AREA)
    pivoted = {
        name: pivot_labels(panel_df, [AREA, DATE], value_col, labels)
        for name, value_col in (
            ("sales", "sales"),
            ("change", "change_pct"),
            ("share", "share_pct"),
        )
    }
    tables = {
        **pivoted,
        "average_share": average_shares(panel_df),
        "correlation": _compute_correlations(pivoted["sales"], labels),
        "refused": rejected_df,
    }
    written = _write_tables(tables, output_folder)
    first_pair_df = written["correlation"].where(
        (col("label_a") == labels[0]) & (col("label_b") == labels[1])
    )
    return Report(
        written,
        panel_df.drop("combined_sales").join(
            first_pair_df.select(AREA, "correlation"), AREA
        ),
    )


def write_rolling_report(
    sales_df: DataFrame,
    labels: Sequence[str],
    output_folder: str,
    lengths: Sequence[int] = DEFAULT_WINDOW_LENGTHS,
) -> Report:
    """Write trailing means on a shared date spine, the longest window pivoted by label, and annual totals."""
    series_df, rejected_df = _split_eligible_areas(sales_df, labels, all_required=True)
    panel_df = _align_on_shared_dates(series_df, *trailing_means(lengths))
    tables = {
        "windows": panel_df,
        "comparison": pivot_labels(
            panel_df, [AREA, DATE], f"mean_{max(lengths)}", labels
        ),
        "annual": pivot_labels(
            yearly_values(panel_df), [AREA, "year"], "yearly_sales", labels
        ),
        "refused": rejected_df,
    }
    yearly_sales = (
        F.sum("sales").over(Window.partitionBy(*SERIES, year(DATE))).cast(TOTAL_TYPE)
    )
    return Report(
        _write_tables(tables, output_folder),
        panel_df.withColumn("yearly_sales", yearly_sales),
    )


def _split_eligible_areas(
    df: DataFrame, labels: Sequence[str], all_required: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the labels' timelines for eligible areas, and the rejected areas with a ``reason``.

    Each rejection also lists the ``labels`` that are missing or have multiple values on the same date.
    The timelines are partitioned by area, so downstream windows and pivots need not shuffle the monthly rows.
    """
    window = Window.partitionBy(AREA)
    has_duplicates = col("figures") > size(SERIES_TIMELINE.observed())
    area_has_duplicates = bool_or(has_duplicates).over(window)
    is_missing_label = lit(all_required) & (count("*").over(window) < len(set(labels)))
    area_cols = {
        "reason": when(area_has_duplicates, "two_values_on_one_date").when(
            is_missing_label, "absent_label"
        ),
        "spine": sort_array(
            array_distinct(
                flatten(collect_list(SERIES_TIMELINE.observed()).over(window))
            )
        ),
    }
    series_df = checkpoint_to_storage(
        build_timelines(select_labels(df, labels), partition_by=[AREA]).withColumns(
            area_cols
        )
    )
    validation_df = series_df.select(
        AREA, "reason", LABEL, when(has_duplicates, col(LABEL)).alias("ambiguous")
    )
    if all_required:
        validation_df = validation_df.unionByName(
            df.select(AREA).distinct(), allowMissingColumns=True
        )
    reason = when(count(LABEL) == 0, "absent_label").otherwise(F.max("reason"))
    missing = array_except(lit(list(labels)), collect_list(LABEL))
    invalid_labels = sort_array(
        when(reason == "absent_label", missing).otherwise(collect_list("ambiguous"))
    )
    rejected_df = (
        validation_df.groupBy(AREA)
        .agg(reason.alias("reason"), invalid_labels.alias("labels"))
        .dropna()
    )
    return series_df.where(col("reason").isNull()).repartition(AREA), rejected_df


def _align_on_shared_dates(series_df: DataFrame, *measures: Column) -> DataFrame:
    """Return each label's sales and ``measures`` for every date on which any label in its area has a value."""
    sales = col("sales").cast(AMOUNT_TYPE).alias("sales")
    return explode_months(series_df, col("spine")).select(
        AREA, DATE, LABEL, sales, *measures
    )


def _compute_correlations(wide_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one correlation per area and label pair. The labels must be the last columns of ``wide_df``."""
    columns = {label: f"series_{i}" for i, label in enumerate(labels)}
    pairs = [
        struct(
            lit(a).alias("label_a"),
            lit(b).alias("label_b"),
            bround(correlation(columns[a], columns[b]), 3).alias("correlation"),
        )
        for a, b in combinations(labels, 2)
    ]
    by_area = wide_df.toDF(AREA, DATE, *columns.values()).groupBy(AREA)
    return by_area.agg(array(*pairs).alias("pairs")).select(AREA, inline("pairs"))


def _write_tables(
    tables: dict[str, DataFrame], output_folder: str
) -> dict[str, DataFrame]:
    """Write tables already partitioned by area, sorting each area by descending growth, then label, then period."""

    def sort_for_output(df: DataFrame) -> DataFrame:
        sort_keys = {
            "growth_pct": desc_nulls_last("growth_pct"),
            LABEL: LABEL,
            DATE: DATE,
            "year": "year",
        }
        order_by = [key for name, key in sort_keys.items() if name in df.columns]
        return df.sortWithinPartitions(AREA, *order_by)

    return write_reports(
        {name: sort_for_output(df) for name, df in tables.items()}, output_folder
    )
