"""Common growth factors across series, estimated by principal component analysis (PCA)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, log, posexplode, zip_with

from tillbook.functions.months import month_index_to_date
from tillbook.functions.ratios import ratio
from tillbook.models.histories import build_recent_vectors
from tillbook.models.matrices import to_lists, to_matrix
from tillbook.schema import DATE

_LOADINGS_SCHEMA = "component int, month_no int, loading double, explained_share double, series_count bigint"


def compute_growth_factors(
    sales: DataFrame, n_components: int = 3, years: int = 3
) -> DataFrame:
    """Compute principal components of year-over-year log growth in the ``years`` before the table's latest year.

    Each series is centred on its own mean growth. Tasks reduce their series to a months-by-months sum
    of outer products, so only that small matrix is collected and decomposed on the driver. Returns no rows
    unless there are more series than ``n_components``.
    """
    months = 12 * years
    growth = zip_with(
        F.slice("values", 13, months),
        F.slice("values", 1, months),
        lambda current, prior: log(ratio(current, prior)),
    )
    cells = (
        build_recent_vectors(sales, years + 1)
        .where(array_min("values") > 0)
        .select((col("start") + 12).alias("start"), growth.alias("growth"))
        .mapInArrow(_outer_products, "start int, series bigint, products array<double>")
        .select("start", "series", posexplode("products").alias("cell", "product"))
        .groupBy("cell", "start")
        .agg(F.sum("product").alias("product"), F.sum("series").alias("series"))
        .collect()
    )
    rows = []
    if cells and cells[0].series > n_components:
        gram_matrix = np.array([cell.product for cell in sorted(cells)]).reshape(
            months, months
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        for component in range(1, n_components + 1):
            eigenvector = eigenvectors[:, -component]
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            explained_share = (
                float(eigenvalues[-component] / eigenvalues.sum())
                if eigenvalues.sum() > 0
                else None
            )
            rows += [
                (component, month, loading, explained_share, cells[0].series)
                for month, loading in enumerate(loadings.tolist(), cells[0].start)
            ]
    return sales.sparkSession.createDataFrame(rows, _LOADINGS_SCHEMA).select(
        "component",
        month_index_to_date(col("month_no")).alias(DATE),
        "loading",
        "explained_share",
        "series_count",
    )


def _outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        growth = to_matrix(batch["growth"])
        centred = growth - growth.mean(axis=1, keepdims=True)
        products = to_lists((centred.T @ centred).reshape(1, -1))
        yield pa.record_batch(
            {"start": batch["start"][:1], "series": [len(batch)], "products": products}
        )
