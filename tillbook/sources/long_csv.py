"""Read and write long-format CSV: one record per business and month, with ``NULL`` for missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.text import null_if_missing
from tillbook.schema import AMOUNT_TYPE, AREA, CODE, CSV_FIELDS, LABEL
from tillbook.sources.exports import replacing
from tillbook.sources.inbox import listing_options, parse_release_columns, release_tag
from tillbook.tasks import limit_listing_parallelism

NULL_TOKEN = "NULL"

# Maps each CSV header to its table column and data type, in file order.
_COLUMNS = dict(
    zip(
        CSV_FIELDS,
        [
            ("year", "smallint"),
            ("month_name", "string"),
            (CODE, "string"),
            (LABEL, "string"),
            ("sales", AMOUNT_TYPE),
        ],
    )
)
_AREA_HEADER = "Area"

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Quoted fields may span lines, so files are not splittable. Cap their size to keep reads parallel.
_RECORDS_PER_FILE = 250_000
# On mounted filesystems Hadoop writes a hidden checksum file per data file, which costs as much as a small release.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# The parser allocates a new buffer per file, so use less than the default of a million characters.
_READ_BUFFER = 1 << 16


def write_releases(records: DataFrame, folder: str) -> None:
    """Write CSV partitioned by release tag, so that ``folder`` can be used as an inbox for the load."""
    output_df = records.select(*_header_columns(), release_tag().alias("release"))
    _write(output_df.hint("rebalance", "release"), folder, partition_by=["release"])


def read_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_releases`` as text records with their release columns."""
    partition_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    release_columns = parse_release_columns(
        partition_dir, col("_metadata.file_modification_time")
    )
    text_columns = [
        null_if_missing(col(header)).alias(name) for header, name in CSV_FIELDS.items()
    ]
    return _read_csv(spark, folder, list(CSV_FIELDS)).select(
        *release_columns, *text_columns
    )


def export_table(sales: DataFrame, folder: str) -> None:
    """Write ``sales`` to ``folder`` as CSV. The area is stored in the last column, so no shuffle is needed."""
    _write(sales.select(*_header_columns(), col(AREA).alias(_AREA_HEADER)), folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_table`` and cast each column to its table type."""
    column_specs = {_AREA_HEADER: (AREA, "bigint"), **_COLUMNS}
    return _read_csv(spark, folder, [*_COLUMNS, _AREA_HEADER]).select(
        *(
            null_if_missing(col(header)).cast(dtype).alias(name)
            for header, (name, dtype) in column_specs.items()
        )
    )


def _header_columns() -> list[Column]:
    return [col(name).alias(header) for header, (name, _) in _COLUMNS.items()]


def _write(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    with replacing(df, folder) as writer:
        writer.options(
            **_CSV_OPTIONS,
            **_NO_CHECKSUM_FILES,
            nullValue=NULL_TOKEN,
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        writer.partitionBy(*partition_by).save(format="csv")


def _read_csv(spark: SparkSession, folder: str, headers: Sequence[str]) -> DataFrame:
    """Read CSV columns as strings, failing on any file whose header does not match ``headers``."""
    limit_listing_parallelism(spark)
    schema = StructType([StructField(header, StringType()) for header in headers])
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **listing_options("csv"), inputBufferSize=_READ_BUFFER
    )
    return reader.csv(
        folder, multiLine=True, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )
