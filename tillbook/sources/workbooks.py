"""Decode xlsx files into sheet grids.

Spark has no xlsx source, so tasks unzip the files and stream the cell values out in Arrow batches.
A task decodes whole workbooks, or a subset of the sheets of a very large one; a compressed sheet is not
splittable. The cells are interpreted downstream, in ``tillbook.operators.sheets``.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    substring,
    when,
)

from tillbook.functions.text import is_missing
from tillbook.operators.joins import salted_join
from tillbook.schema import RELEASE
from tillbook.sources.exports import write_report
from tillbook.sources.inbox import (
    Inbox,
    get_file_size_stats,
    compute_straggler_threshold,
)
from tillbook.storage import checkpoint_to_storage

WHOLE_FILE_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 1 << 20
_BYTES_PER_TASK = 4 << 20
_MAX_SPLITS = 16
# Matches a worksheet entry in the central directory at the end of a zip archive.
_SHEET_ENTRY_PATTERN = r"(?s)PK\x01\x02.{42}[^\x00]{0,16}?worksheets/[^/\x00]+?\.xml"

_DECODED_SCHEMA = "workbook bigint, sheet string, row_idx int, cells array<string>, is_numeric array<boolean>, error string"
_DECODED_ARROW_SCHEMA = pa.schema(
    {
        "workbook": pa.int64(),
        "sheet": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.list_(pa.string()),
        "is_numeric": pa.list_(pa.bool_()),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
_MAX_ROWS, _MAX_COLUMNS = 1 << 20, 1 << 14
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

# Exceptions that a corrupt archive, malformed XML or an invalid cell can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    RuntimeError,
    ValueError,
)


class DecodedWorkbooks:
    """Cells from multiple workbooks, decoded once. ``files_df`` needs ``release_id``, ``length`` and ``content``."""

    def __init__(
        self, files_df: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> None:
        self._rows = checkpoint_to_storage(
            plan_decode_tasks(files_df, whole_file_bytes).mapInArrow(
                _decode_batches, _DECODED_SCHEMA
            )
        )

    @property
    def unreadable(self) -> DataFrame:
        """The ``workbook`` and ``error`` of each file that failed to decode."""
        return (
            self._rows.where(col("error").isNotNull())
            .groupBy("workbook")
            .agg(F.min("error").alias("error"))
        )

    @property
    def grid(self) -> DataFrame:
        """All decoded sheet rows, including those read from a corrupt file before decoding failed."""
        return self._rows.where(col("error").isNull()).drop("error")

    @property
    def cells(self) -> DataFrame:
        """One row per non-missing cell in the readable workbooks, with its position and value."""
        readable_df = salted_join(
            self.grid, self.unreadable, ["workbook"], ["sheet", "row_idx"], "left_anti"
        )
        is_numeric = get("is_numeric", col("col_idx"))
        return (
            readable_df.select("*", posexplode("cells").alias("col_idx", "cell"))
            .where(~is_missing(col("cell")))
            .select(
                "workbook",
                "sheet",
                "row_idx",
                "col_idx",
                when(~is_numeric, col("cell")).alias("text_value"),
                when(is_numeric, col("cell").try_cast("double")).alias("number_value"),
            )
        )


def read_cells(spark: SparkSession, folder: str, report_folder: str) -> DataFrame:
    """Read the ``cells`` of the xlsx files under ``folder``; report unreadable files in ``report_folder``."""
    inbox = Inbox(spark, folder, "xlsx")
    decoded = DecodedWorkbooks(inbox.files())
    unreadable_df = decoded.unreadable.union(
        inbox.empty_files().select(RELEASE, lit("The file is empty"))
    )
    write_report(unreadable_df, report_folder)
    return decoded.cells


def plan_decode_tasks(files_df: DataFrame, whole_file_bytes: int) -> DataFrame:
    """Plan input splits, each with a file, the ``first`` sheet index to read and the ``step`` between sheets.

    Spark assigns only a few dozen files to a task however small they are, so small files are coalesced by actual size.
    """
    unsplit_df = files_df.select(
        RELEASE, "content", lit(0).alias("first"), lit(1).alias("step")
    )
    cores, (total_bytes, max_bytes) = (
        files_df.sparkSession.sparkContext.defaultParallelism,
        get_file_size_stats(files_df),
    )
    num_partitions = max(2 * cores, total_bytes // _BYTES_PER_TASK)
    threshold = compute_straggler_threshold(
        files_df, _MIN_SPLIT_BYTES, whole_file_bytes, (total_bytes, max_bytes)
    )
    if threshold is None:
        return unsplit_df.coalesce(num_partitions)
    # An inaccurate count only affects how evenly the sheets are distributed.
    sheet_count = regexp_count(
        decode(substring("content", -(1 << 16), 1 << 16), "ISO-8859-1"),
        lit(_SHEET_ENTRY_PATTERN),
    )
    num_splits = least(greatest(sheet_count, lit(1)), lit(_MAX_SPLITS))
    split_columns = {
        "first": explode(sequence(lit(0), num_splits - 1)),
        "step": num_splits,
    }
    num_tasks = max(_MAX_SPLITS, cores)
    splits_df = (
        unsplit_df.where(col("length") > threshold)
        .withColumns(split_columns)
        .repartition(num_tasks, RELEASE, "first")
    )
    return splits_df.unionByName(
        unsplit_df.where(col("length") <= threshold).coalesce(num_partitions)
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = (split for batch in batches for split in zip(*batch.columns))
    rows = (
        row
        for split in splits
        for row in _decode_file(*(value.as_py() for value in split))
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_DECODED_ARROW_SCHEMA
        )


def _decode_file(
    workbook_id: int, content: bytes, first_sheet: int, sheet_step: int
) -> Iterator[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            [workbook_path] = _read_relationships(
                archive, "", "officeDocument"
            ).values()
            shared_strings = [
                _extract_text(item)
                for part_path in _read_relationships(
                    archive, workbook_path, "sharedStrings"
                ).values()
                for item in _iter_elements(archive, part_path, "si")
            ]
            sheet_paths = _read_relationships(archive, workbook_path, "sheet")
            for sheet in islice(
                _iter_elements(archive, workbook_path, "sheet"),
                first_sheet,
                None,
                sheet_step,
            ):
                [rel_id] = (
                    value for name, value in sheet.items() if name.endswith("}id")
                )
                for row in _iter_sheet_rows(
                    archive, sheet_paths[rel_id], shared_strings
                ):
                    yield workbook_id, sheet.attrib["name"], *row, None
    except _CORRUPT_FILE_ERRORS as error:
        yield workbook_id, None, None, None, None, f"{type(error).__name__}: {error}"


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with this tag, in any namespace, freeing each after use."""
    suffix = "}" + tag
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str, rel_type: str
) -> dict[str, str]:
    """Map IDs to target paths for the relationships of ``part_path`` whose type ends in ``rel_type``."""
    folder, name = posixpath.split(part_path)
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        for rel in _iter_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
        if rel.attrib["Type"].endswith(rel_type)
    }


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part_path: str, shared_strings: list[str]
) -> Iterator[tuple]:
    """Yield each non-empty row's index, cells and numeric flags. An empty sheet yields one row with no cells."""
    row_idx, is_empty = -1, True
    for row in _iter_elements(archive, part_path, "row"):
        row_idx = int(row.get("r", row_idx + 2)) - 1
        values, col_idx = {}, -1
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            col_idx = (
                _column_index(address.rstrip("0123456789")) if address else col_idx + 1
            )
            if not (0 <= row_idx < _MAX_ROWS and 0 <= col_idx < _MAX_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            if value := _parse_cell_value(cell, namespace, shared_strings):
                values[col_idx] = value
        if values:
            is_empty = False
            yield row_idx, *zip(
                *(values.get(index, (None, False)) for index in range(max(values) + 1))
            )
    if is_empty:
        yield 0, (), ()


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number - 1


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple[str | None, bool] | None:
    """Return a cell's text and whether it is numeric, or None if it is empty. Formulas use their cached result."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(namespace + "is"))), False
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return None
    if cell_type == "n":
        # Spreadsheets store 2.675 as 2.6749999999999998; the shortest representation recovers the entered value.
        return (
            raw_value if raw_value.lstrip("-").isdigit() else repr(float(raw_value))
        ), True
    if cell_type == "s":
        return shared_strings[int(raw_value)], False
    if cell_type == "b":
        return ("FALSE" if raw_value == "0" else "TRUE"), False
    return (None if cell_type == "e" else raw_value), False


def _extract_text(item: ElementTree.Element) -> str:
    """Extract a plain string or concatenate rich text runs, ignoring phonetic guides."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = "".join(
        element.findtext(namespace + "t", "")
        for element in (item, *item.findall(namespace + "r"))
    )
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
