"""Aggregate published rows into monthly time series.

A series is keyed by area and exact label. Its monthly value is the sum of its non-null sales over all
codes; months without any are gaps. Tasks pre-aggregate to one row per series and year, so each label is
shuffled once per twelve months, and a series' size depends on its date range, not its number of codes.
The years are then concatenated into one timeline per series, which ``explode_months`` expands without a
shuffle. Input rows are repartitioned across more tasks first only if a task would hold too many years.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    getbit,
    inline,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    year,
)

from tillbook.functions.amounts import total
from tillbook.functions.evaluation import pushdown_barrier
from tillbook.functions.months import (
    count_distinct_months,
    month_index_to_date,
    month_mask,
)
from tillbook.functions.ratios import cents
from tillbook.functions.text import folded
from tillbook.functions.timelines import (
    Timeline,
    concat_timelines,
    sum_timelines,
    year_timeline,
)
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.schema import AMOUNT_TYPE, AREA, CODE, DATE, LABEL, SERIES
from tillbook.tasks import (
    groups_fit_in_tasks,
    limit_file_split_size,
    compute_task_count,
)

MONTH_NO = "month_no"
VALUE_COLUMNS = (*SERIES, DATE, "sales")
# The timeline of the row's own series, as opposed to one added by a join.
SERIES_TIMELINE = Timeline("timeline")


def series_window() -> WindowSpec:
    """Return a per-series window ordered by ``MONTH_NO``; row frames count observations, range frames months."""
    return Window.partitionBy(*SERIES).orderBy(MONTH_NO)


def drop_null_sales(sales: DataFrame) -> DataFrame:
    """Return the rows with non-null sales."""
    return sales.where(col("sales").isNotNull())


def select_labels(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the rows with non-null sales whose label exactly matches one of ``labels``."""
    return drop_null_sales(sales).where(col(LABEL).isin(*labels))


def normalize_label_spellings(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Normalize labels to their spelling in ``labels``, matching regardless of case, accents and trailing spaces.

    Label filters on the result ignore those differences, but are no longer pushed down to the scan.
    """
    match_position = array_position(
        array(*(folded(lit(label)) for label in labels)), folded(col(LABEL))
    )
    return sales.withColumn(
        LABEL,
        pushdown_barrier(
            coalesce(get(lit(list(labels)), match_position.cast("int") - 1), LABEL)
        ),
    )


def year_timelines(sales: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Return the timeline, month ``mask`` and value count (``figures``) for each series and ``year`` with data.

    Each task aggregates a bounded number of years, regardless of input size or storage order.
    """
    return _aggregate_by_year(sales, keys, _estimate_partition_count(sales, keys))


def _estimate_partition_count(sales: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the partition count needed for the yearly aggregation, or None if Spark's partitioning suffices."""
    non_null_sales = drop_null_sales(sales)
    group_keys = [*keys, year(DATE)]
    if groups_fit_in_tasks(non_null_sales, group_keys):
        return None
    # Smaller file splits may make the groups fit. If not, they still bound the rows a task buffers for the shuffle.
    if limit_file_split_size(sales.sparkSession) and groups_fit_in_tasks(
        non_null_sales, group_keys
    ):
        return None
    return compute_task_count(sales.sparkSession, sales.count())


def _aggregate_by_year(
    sales: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Sum by key and year. Given ``num_partitions``, every shuffle uses it and the output is partitioned by ``keys``."""
    sales_cents = cents(col("sales").cast(AMOUNT_TYPE)).cast("bigint")
    non_null_sales = drop_null_sales(sales).withColumns(
        {"year": year(DATE), "month": F.month(DATE), "cents": sales_cents}
    )
    aggregations = (
        year_timeline("year", "month", "cents").alias(SERIES_TIMELINE.name),
        month_mask(col("month")).alias("mask"),
        count("*").alias("figures"),
    )
    if num_partitions is None:
        return non_null_sales.groupBy(*keys, "year").agg(*aggregations)
    if CODE in keys or CODE not in sales.columns:
        return (
            non_null_sales.repartition(num_partitions, *keys)
            .groupBy(*keys, "year")
            .agg(*aggregations)
        )
    # Salt by code and aggregate in two stages, so a series with many codes is not shuffled to a single task.
    return (
        non_null_sales.withColumn("part", pmod(xxhash64(CODE), num_partitions))
        .repartition(num_partitions, *keys, "part")
        .groupBy(*keys, "part", "year")
        .agg(*aggregations)
        .repartition(num_partitions, *keys)
        .groupBy(*keys, "year")
        .agg(
            sum_timelines("year", SERIES_TIMELINE.name).alias(SERIES_TIMELINE.name),
            bit_or("mask").alias("mask"),
            F.sum("figures").alias("figures"),
        )
    )


def build_timelines(
    sales: DataFrame, partition_by: Sequence[str] = SERIES
) -> DataFrame:
    """Return one row per non-empty series, with its timeline and input value count (``figures``)."""
    return _concat_yearly_timelines(_collect_years_by_series(sales, partition_by))


def build_sortable_timelines(sales: DataFrame) -> DataFrame:
    """Build timelines for per-series windows and aggregations, where a task buffers all the months it explodes.

    Counts ``sales`` first, so that a larger input increases the number of partitions rather than their size.
    """
    return _concat_yearly_timelines(
        _collect_years_by_series(
            sales, SERIES, compute_task_count(sales.sparkSession, sales.count())
        )
    )


def _collect_years_by_series(
    sales: DataFrame, partition_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    num_agg_partitions = _estimate_partition_count(sales, SERIES)
    aggregated = _aggregate_by_year(sales, SERIES, num_agg_partitions)
    num_partitions = num_agg_partitions or num_partitions
    # Spark skips this shuffle if the aggregates already have the requested partitioning.
    repartitioned = (
        aggregated.repartition(num_partitions, *partition_by)
        if num_partitions
        else aggregated.repartition(*partition_by)
    )
    years = collect_list(struct("year", "mask", SERIES_TIMELINE.name)).alias("years")
    return repartitioned.groupBy(*SERIES).agg(years, F.sum("figures").alias("figures"))


def _concat_yearly_timelines(series: DataFrame) -> DataFrame:
    by_year = series.select(
        *SERIES,
        "figures",
        map_from_arrays("years.year", f"years.{SERIES_TIMELINE.name}").alias("by_year"),
    )
    return by_year.select(
        *SERIES,
        "figures",
        pushdown_barrier(concat_timelines(col("by_year"))).alias(SERIES_TIMELINE.name),
    )


def explode_months(timelines: DataFrame, months: Column) -> DataFrame:
    """Explode each timeline over an ascending array of ``months``, adding the date and ``sales``.

    In each output row, ``MONTH_NO`` is the month at index ``place`` of ``months``, and ``path`` holds the cents
    for all of them. Spark does not copy the arrays into each row as long as the next step selects from them.
    """
    month = col(MONTH_NO)
    return (
        timelines.withColumn("months", pushdown_barrier(months))
        .withColumn("path", SERIES_TIMELINE.along(col("months")))
        .select("*", posexplode("months").alias("place", MONTH_NO))
        .withColumns(
            {DATE: month_index_to_date(month), "sales": SERIES_TIMELINE.amount(month)}
        )
    )


def explode_observations(timelines: DataFrame) -> DataFrame:
    """Explode each timeline over its calendar months and keep those with a value."""
    return explode_months(timelines, SERIES_TIMELINE.calendar()).where(
        SERIES_TIMELINE.cents(col(MONTH_NO)).isNotNull()
    )


def lag_month(offset: int = 1) -> Column:
    """Return the month ``offset`` positions back (ahead if negative) on ``explode_months`` output; null out of bounds."""
    return get("months", col("place") - offset)


def series_values(sales: DataFrame) -> DataFrame:
    """Return one row per series and month with a value."""
    return explode_observations(year_timelines(sales)).select(*VALUE_COLUMNS)


def yearly_values(sales: DataFrame) -> DataFrame:
    """Return ``yearly_sales`` and ``months_reported`` for each series and year with data."""
    return (
        drop_null_sales(sales)
        .groupBy(*SERIES, year(DATE).cast("smallint").alias("year"))
        .agg(
            total("sales").alias("yearly_sales"),
            count_distinct_months(F.month(DATE)).alias("months_reported"),
        )
    )


def get_complete_years(sales: DataFrame) -> DataFrame:
    """Return the ``yearly_values`` rows that have a value in all twelve months."""
    return (
        yearly_values(sales).where(col("months_reported") == 12).drop("months_reported")
    )


def build_area_spines(sales: DataFrame) -> DataFrame:
    """Build each area's date ``spine``: the sorted indexes of the months in which any of its series has a value."""
    return _build_spines_from_masks(
        drop_null_sales(sales)
        .groupBy(AREA, year(DATE).alias("year"))
        .agg(month_mask(F.month(DATE)).alias("mask"))
    )


def with_spines(sales: DataFrame) -> DataFrame:
    """Build timelines joined to their area's ``spine``. Both reuse one shuffle, so ``sales`` is scanned once."""
    series = _collect_years_by_series(sales, SERIES)
    masks = (
        series.select(AREA, inline("years"))
        .groupBy(AREA, "year")
        .agg(bit_or("mask").alias("mask"))
    )
    return salted_join(
        _concat_yearly_timelines(series),
        _build_spines_from_masks(masks),
        [AREA],
        [LABEL],
        fan_out=SMALL_SALT_BUCKETS,
    )


def _build_spines_from_masks(masks: DataFrame) -> DataFrame:
    january_index = col("year") * 12
    months = F.filter(
        sequence(january_index, january_index + 11),
        lambda _, offset: getbit("mask", offset + 1) == 1,
    )
    return masks.groupBy(AREA).agg(
        sort_array(flatten(collect_list(months))).alias("spine")
    )


def align_to_spine(sales: DataFrame) -> DataFrame:
    """Return one row per series and month of its area's date spine, with null sales for gaps."""
    return explode_months(with_spines(sales), col("spine")).select(*VALUE_COLUMNS)


def pivot_labels(
    df: DataFrame, index: Sequence[str], value_col: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot ``value_col`` to one row per ``index`` and one column per label. Multiple rows per cell raise an error.

    Column names are case-insensitive, so a colliding label gets a numeric suffix, as in ``shoes (2)``.
    """
    pivot_columns = []
    used_names = {name.lower() for name in index}
    for label in dict.fromkeys(labels):
        candidate_names = itertools.chain(
            [label], (f"{label} ({suffix})" for suffix in itertools.count(2))
        )
        name = next(name for name in candidate_names if name.lower() not in used_names)
        used_names.add(name.lower())
        is_label = col(LABEL) == label
        duplicate_error = raise_error(
            lit(f"Cannot pivot: {label!r} has two rows for one period")
        )
        pivot_column = when(count_if(is_label) > 1, duplicate_error).otherwise(
            F.max(when(is_label, col(value_col)))
        )
        pivot_columns.append(pivot_column.alias(name))
    return df.where(col(LABEL).isin(*labels)).groupBy(*index).agg(*pivot_columns)


def get_earliest_sales(sales: DataFrame, label: str, limit: int = 5) -> DataFrame:
    """Return each area's earliest values for a label. Tasks keep only ``limit`` rows per area before the shuffle."""
    row_no = row_number().over(Window.partitionBy(AREA).orderBy(DATE, "sales_id"))
    ranked = select_labels(sales, [label]).select(
        AREA, row_no.alias("row_no"), DATE, "sales"
    )
    return ranked.where(col("row_no") <= limit)
