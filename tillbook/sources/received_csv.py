"""Read CSV files that each have their own header, quoting and line endings.

Spark's CSV source applies one header to all files, accepts unclosed quotes, and cannot split a file
with multiline fields. Files are therefore read as text and parsed with Spark's regex functions.
A small file is a single *chunk*. A large file is split into chunks at record boundaries, in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    get,
    lag,
    least,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.functions.text import null_if_missing
from tillbook.operators.joins import salted_join
from tillbook.schema import AREA, CSV_FIELDS, RELEASE
from tillbook.sources.exports import write_report
from tillbook.sources.inbox import (
    RELEASE_COLUMNS,
    Inbox,
    parse_release_columns,
    compute_straggler_threshold,
)
from tillbook.storage import checkpoint_to_storage

WHOLE_FILE_BYTES = 32 << 20
_MIN_SPLIT_BYTES = 4 << 20
LINES_PER_CHUNK = 20_000

# A quote starts quoting only at the beginning of a field. All quantifiers are possessive, so matching is linear.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf'((?:[^"\n]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"?+|")*+)(?:\n|\z)'
# Match BOMs and empty lines in any order, so it does not matter that Spark's text source strips the first BOM.
_PREAMBLE_PATTERN = r"\A(?:\ufeff|\r?\n|\r\z)*+"
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"|(?<=[^,\n])")*+\z'
)


def validate_headers(files_df: DataFrame, keep: list[str]) -> DataFrame:
    """Validate the header in each file's ``content``, reporting its column count and missing and extra columns."""
    header = col("header")
    missing = _missing_columns(header)
    return files_df.select(*keep, _parse_header(col("content")).alias("header")).select(
        *keep,
        size(header).alias("column_count"),
        missing.alias("missing_columns"),
        size(F.filter(header, lambda name: ~name.isin(*CSV_FIELDS))).alias(
            "extra_columns"
        ),
        (missing == "").alias("header_ok"),
    )


def scan_inbox(
    inbox: Inbox,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Parse CSV files into text records and marker rows, each tagged with its release.

    ``is_record`` is false for marker rows, and every non-empty file produces at least one. A non-null
    ``problem`` says why the row's file is malformed or which columns are missing. Files larger than
    ``whole_file_bytes`` are split, as are smaller files that would cause straggler tasks.
    """
    files_df, text = inbox.files(), col("text")
    threshold = compute_straggler_threshold(
        files_df, _MIN_SPLIT_BYTES, whole_file_bytes
    )
    chunks_df = (
        (files_df if threshold is None else files_df.where(col("length") <= threshold))
        .select(*RELEASE_COLUMNS, col("content").cast("string").alias("text"))
        .withColumns(
            {
                "header": _parse_header(text),
                "is_first": lit(True),
                "unclosed": _has_unclosed_quote(_strip_preamble(text)),
            }
        )
    )
    if threshold is not None:
        chunks_df = chunks_df.unionByName(
            _split_large_files(inbox, threshold, lines_per_piece)
        )
    return _parse_chunks(chunks_df)


def validate_files(releases_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Return each release with the ``problem`` reported for it in ``scan_df``, or null if it is valid."""
    # A string min needs a sort-based aggregate. Every scanned file has a marker row, so valid records can be skipped.
    status_df = scan_df.where(~col("is_record") | col("problem").isNotNull())
    summary_df = status_df.groupBy(RELEASE, AREA).agg(
        F.min("problem").alias("problem"), count("*").alias("rows")
    )
    return (
        releases_df.join(summary_df, [RELEASE, AREA], "left")
        .withColumn(
            "problem",
            when(col("rows").isNull(), "empty_file").otherwise(col("problem")),
        )
        .drop("rows")
    )


def read_records(spark: SparkSession, folder: str, report_folder: str) -> DataFrame:
    """Read text records from the valid CSV files under ``folder``; report invalid files in ``report_folder``."""
    inbox = Inbox(spark, folder, "csv")
    scan_df = checkpoint_to_storage(scan_inbox(inbox))
    invalid_df = write_report(
        validate_files(inbox.releases(), scan_df).where(col("problem").isNotNull()),
        report_folder,
    )
    records_df = scan_df.where("is_record").drop("is_record", "problem")
    return salted_join(
        records_df, invalid_df, [RELEASE, AREA], list(CSV_FIELDS.values()), "left_anti"
    )


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Parse chunks of complete records into the rows described in ``scan_inbox``."""
    header = col("header")
    missing = _missing_columns(header)
    lines_df = chunks_df.select(
        *RELEASE_COLUMNS,
        "is_first",
        when(col("is_first"), _strip_preamble(col("text")))
        .otherwise(col("text"))
        .alias("text"),
        size(header).alias("width"),
        transform(
            lit(list(CSV_FIELDS)), lambda name: array_position(header, name) - 1
        ).alias("places"),
        when(col("unclosed"), "malformed: a quote is never closed")
        .when(missing != "", concat(lit("missing_columns: "), missing))
        .alias("problem"),
    ).select(
        "*",
        posexplode_outer(regexp_extract_all("text", lit(_RECORD_PATTERN))).alias(
            "number", "line"
        ),
    )
    is_record = ~col("line").isin("", "\r") & ~(col("is_first") & (col("number") == 0))
    width_error = when(
        size("fields") > col("width"),
        "malformed: a record has more fields than the header",
    )
    return (
        lines_df.where(is_record | (col("number") == 0))
        .withColumns(
            {
                "is_record": is_record,
                "fields": when(is_record, _split_fields(col("line"))),
            }
        )
        .select(
            *RELEASE_COLUMNS,
            "is_record",
            least("problem", width_error).alias("problem"),
            *(
                get("fields", col("places")[index].cast("int")).alias(name)
                for index, name in enumerate(CSV_FIELDS.values())
            ),
        )
        .withColumns({name: _unquote(col(name)) for name in CSV_FIELDS.values()})
        .withColumns({name: null_if_missing(col(name)) for name in CSV_FIELDS.values()})
    )


def _split_large_files(inbox: Inbox, min_bytes: int, lines_per_piece: int) -> DataFrame:
    """Split files larger than ``min_bytes`` into chunks of complete records.

    A block of lines may start inside or outside a quoted field, so its final quote state is computed for
    both cases. Chaining these two flags within each file identifies the blocks that start at a record
    boundary. Each remaining block is merged into the preceding one.
    """
    blocks_df = _read_line_blocks(inbox, min_bytes, lines_per_piece)
    text = col("text")
    flags_df = blocks_df.select(
        "path",
        "run",
        _has_unclosed_quote(text).alias("opens"),
        when(text.contains("\ufeff"), _has_unclosed_quote(_strip_preamble(text))).alias(
            "opens_after_mark"
        ),
        _has_unclosed_quote(concat(lit('"'), text)).alias("stays_open"),
        text.rlike(rf"{_PREAMBLE_PATTERN}\z").alias("is_blank"),
    )
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("run")
    # A block whose flags agree resets the quote state; each later block that opens a quote toggles it.
    since_reset_window = Window.partitionBy("path", "settled_at").orderBy("run")
    starts_unquoted = ~lag("ends_open", 1, False).over(running_window)
    first_nonblank_block = F.min(when(~col("is_blank"), col("run"))).over(file_window)
    has_header = col("run") == col("header_run")
    chunk_plan_df = (
        flags_df.withColumn(
            "header_run", coalesce(first_nonblank_block, F.max("run").over(file_window))
        )
        .where(col("run") >= col("header_run"))
        .withColumn(
            "opens", coalesce(when(has_header, col("opens_after_mark")), "opens")
        )
        .withColumn(
            "settled_at",
            F.max(when(col("opens") == col("stays_open"), col("run"))).over(
                running_window
            ),
        )
        .withColumn("ends_open", count_if("opens").over(since_reset_window) % 2 == 1)
        .withColumn("starts_closed", starts_unquoted)
        .select(
            "path",
            "run",
            F.max(when(col("starts_closed"), col("run")))
            .over(running_window)
            .alias("piece"),
            "header_run",
            max_by("ends_open", "run").over(file_window).alias("unclosed"),
        )
        # An unclosed quote would merge the rest of the file into one chunk. The header block is enough to reject it.
        .where(~col("unclosed") | has_header)
    )
    chunks_df = (
        blocks_df.join(chunk_plan_df, ["path", "run"])
        .withColumn("is_first", col("piece") == col("header_run"))
        .groupBy("path", *RELEASE_COLUMNS, "piece", "is_first", "unclosed")
        .agg(_concat_in_order("run", text).alias("text"))
    )
    headers_df = chunks_df.where("is_first").select(
        "path", _parse_header(text).alias("header")
    )
    return salted_join(chunks_df, headers_df, ["path"], spread_by=["piece"]).drop(
        "path", "piece"
    )


def _read_line_blocks(inbox: Inbox, min_bytes: int, lines_per_block: int) -> DataFrame:
    """Group consecutive lines of each large file into ``text`` blocks, ordered within the file by ``run``."""
    lines_df = (
        inbox.scan("text", lineSep="\n")
        .where(col("_metadata.file_size") > min_bytes)
        .select("_metadata.*", "value", monotonically_increasing_id().alias("line"))
    )
    block_key = struct(
        "file_block_start", floor(col("line") / lines_per_block).alias("number")
    )
    blocks_df = lines_df.groupBy(
        col("file_path").alias("path"), "file_modification_time", block_key.alias("run")
    ).agg(_concat_in_order("line", concat("value", lit("\n"))).alias("text"))
    return checkpoint_to_storage(
        blocks_df.select(
            *parse_release_columns(col("path"), col("file_modification_time")),
            "path",
            "run",
            "text",
        )
    )


def _concat_in_order(order_by: str, text: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, text.alias("text"))))["text"], ""
    )


def _strip_preamble(text: Column) -> Column:
    """Remove any BOMs and empty lines before the header."""
    return regexp_replace(text, _PREAMBLE_PATTERN, "")


def _has_unclosed_quote(text: Column) -> Column:
    return ~text.rlike(_BALANCED_QUOTES_PATTERN)


def _parse_header(text: Column) -> Column:
    """Parse column names from a file's first non-empty line."""
    line = regexp_extract(
        text, rf"{_PREAMBLE_PATTERN}({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)", 1
    )
    return when(line == "", array()).otherwise(transform(_split_fields(line), _unquote))


def _missing_columns(header: Column) -> Column:
    return array_join(array_except(lit(sorted(CSV_FIELDS)), header), "|")


def _split_fields(line: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unescaped = replace(quoted_text, lit('""'), lit('"'))
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
