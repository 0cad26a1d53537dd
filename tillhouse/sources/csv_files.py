"""CSV and text file readers that preserve the source row order."""

from collections.abc import Callable, Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.config import NULL_MARKERS
from tillhouse.errors import InputError
from tillhouse.folders import Folder
from tillhouse.functions.csv_fields import unless_null_word
from tillhouse.operators.columns import normalize_columns
from tillhouse.operators.inference import infer_types, try_cast_text
from tillhouse.operators.joins import lookup
from tillhouse.schemas import ROW_ORDER_COLUMN
from tillhouse.scratch import materialize, materialize_with_totals
from tillhouse.specs import quote_identifier

# RFC 4180 quoting. Spark's defaults would trim spaces and treat backslashes as escapes.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for files written by this library. A fixed line separator preserves carriage returns inside
# values. Multiline CSV files are not splittable, so cap the number of records per file instead.
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "maxRecordsPerFile": "1000000",
}

# Uncompressed CSV is many times larger than its source, so tables above this row count are compressed.
MAX_PLAIN_ROWS = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Repartition lines in contiguous blocks of this size, since adjacent lines compress well together.
_LINES_PER_RUN = 256

_SPARK_MAX_COLUMNS = 20480
_CORRUPT_RECORD_COLUMN = "_damaged_record"

# Callback that receives a scan's corrupt records as `file_name`, `record_no`, `line_text` and `reason`.
QuarantineWriter = Callable[[DataFrame], object]


def get_write_options(n_rows: int) -> dict[str, str]:
    """Return `WRITE_OPTIONS` for an estimated row count, adding gzip compression above `MAX_PLAIN_ROWS`."""
    return WRITE_OPTIONS | _GZIP_OPTIONS if n_rows > MAX_PLAIN_ROWS else WRITE_OPTIONS


def get_read_options(n_columns: int) -> dict[str, str]:
    """Return read options for files written with `WRITE_OPTIONS`, raising the column limit if needed."""
    max_columns = str(max(n_columns, _SPARK_MAX_COLUMNS))
    return {
        **_DIALECT,
        "lineSep": "\n",
        "multiLine": "true",
        "mode": "FAILFAST",
        "maxColumns": max_columns,
    }


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    null_words: Sequence[str] = NULL_MARKERS,
    multiline: bool = True,
    numbered: bool = False,
    quarantine: QuarantineWriter | None = None,
) -> DataFrame:
    """Read CSV files that share a header and normalize the column names. Mismatched headers are an error.

    The files are parsed once and materialized as Parquet. Records with the wrong field count are never
    truncated or padded: they are passed to `quarantine`, or raise `InputError` if it is not provided.

    Args:
        types: declared types by normalized column name; values that fail to cast become null. The types
            of the other columns are inferred from all of their values.
        null_words: field values to treat as null.
        multiline: allow line breaks inside values. Disable it to read one large file in parallel.
        numbered: add the position of each row as `row_seq`, unless the files already have that column.
    """
    raw_df, column_names = _scan_text(spark, path, multiline)
    with_metadata_df = raw_df.select(
        F.struct(*map(quote_identifier, column_names)).alias("fields"),
        _CORRUPT_RECORD_COLUMN,
        *_get_source_metadata_columns(),
    )
    materialized_df, totals = materialize_with_totals(
        with_metadata_df, "scanned", n_damaged=F.count(_CORRUPT_RECORD_COLUMN)
    )
    numbered = numbered and ROW_ORDER_COLUMN not in column_names
    records_df = (
        _add_row_numbers(materialized_df)
        if numbered or totals["n_damaged"]
        else materialized_df
    )
    if totals["n_damaged"]:
        _quarantine_corrupt_records(
            records_df.filter(F.isnotnull(_CORRUPT_RECORD_COLUMN)),
            totals["n_damaged"],
            quarantine,
        )

    valid_df = records_df.filter(F.isnull(_CORRUPT_RECORD_COLUMN)).select(
        *[ROW_ORDER_COLUMN] * numbered, "fields.*"
    )
    column_types = dict(types or {})
    column_types |= infer_types(
        valid_df,
        [name for name in column_names if name not in column_types],
        null_words,
    )
    return valid_df.withColumns(
        {
            name: try_cast_text(
                unless_null_word(F.col(quote_identifier(name)), null_words),
                column_types[name],
            )
            for name in column_names
        }
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the ingest jobs' input schema: `file_name`, `line_no` and `line_text`."""
    return _number_and_rebalance_lines(spark.read.text(path), F.col("_file")).drop(
        ROW_ORDER_COLUMN
    )


def scan_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `scan_lines`, but read `folder` recursively, use relative paths as file names, and include `row_seq`."""
    depth = len(PurePosixPath(Folder(spark, folder).uri).parts)
    encoded_path = F.regexp_replace("_file", f"^(?:[^/]+/+){{{depth}}}", "")
    relative_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return _number_and_rebalance_lines(
        spark.read.text(folder, recursiveFileLookup=True), relative_path
    )


def number_in_file_order(df: DataFrame) -> DataFrame:
    """Add 1-based row numbers to a file scan: `row_seq` by path and position, `_row_in_file` per `_file`.

    Spark assigns file splits in no particular order, so rows are numbered within their split and offset
    by the row counts of the preceding splits. Only the list of splits is sorted, never the rows.
    """
    return _add_row_numbers(
        materialize(df.select("*", *_get_source_metadata_columns()), "scanned")
    )


def _number_and_rebalance_lines(text: DataFrame, file_name: Column) -> DataFrame:
    """Materialize a text scan in balanced partitions and number its lines. `file_name` is evaluated once per split.

    Spark bin-packs files into tasks by descending size, so the first task can get a third of all lines
    and most others almost none. Materializing without repartitioning would propagate that skew downstream.
    """
    n_partitions = 2 * text.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = text.select(
        "value", *_get_source_metadata_columns()
    ).repartition(n_partitions, F.expr(f"_scan_id div {_LINES_PER_RUN}"))
    lines_df = _add_row_numbers(
        materialize(repartitioned_df, "scanned"), file_name=file_name
    )
    return lines_df.selectExpr(
        ROW_ORDER_COLUMN, "file_name", "_row_in_file AS line_no", "value AS line_text"
    )


def _scan_text(
    spark: SparkSession, path: str, multiline: bool
) -> tuple[DataFrame, list[str]]:
    """Read all CSV fields as strings and return the DataFrame and its normalized column names.

    A column with an empty header, such as a saved index, is named `unnamed_<position>`.
    """
    header_df = spark.read.csv(path, multiLine=multiline, **_DIALECT)
    header = [
        "" if name == f"_c{position}" else name
        for position, name in enumerate(header_df.columns)
    ]
    column_names = normalize_columns(
        header_df.toDF(
            *(name or f"unnamed_{position}" for position, name in enumerate(header))
        )
    ).columns
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = spark.read.csv(
        path,
        schema,
        multiLine=multiline,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **_DIALECT,
    )
    return raw_df.toDF(*column_names, _CORRUPT_RECORD_COLUMN), column_names


def _quarantine_corrupt_records(
    corrupt_df: DataFrame, n_damaged: int, quarantine: QuarantineWriter | None
) -> None:
    records_df = corrupt_df.select(
        "_file", "_row_in_file", _CORRUPT_RECORD_COLUMN, F.lit("wrong_field_count")
    )
    records_df = records_df.toDF("file_name", "record_no", "line_text", "reason")
    if quarantine is None:
        first_record = records_df.orderBy("file_name", "record_no").first()
        raise InputError(
            f"{n_damaged} records have more or fewer fields than their header; "
            f"the first is record {first_record['record_no']} of {first_record['file_name']}"
        )
    quarantine(records_df)


def _get_source_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_scan_id"),
    ]


def _add_row_numbers(rows: DataFrame, **per_file_columns: Column) -> DataFrame:
    split_row_count = F.col("_split_rows")
    offset = 1 - split_row_count - F.col("_first_id")
    splits_df = (
        rows.groupBy("_file", "_split")
        .agg(F.min("_scan_id").alias("_first_id"), F.count("*").alias("_split_rows"))
        .withColumn(
            "_file_shift",
            F.sum(split_row_count).over(Window.partitionBy("_file").orderBy("_split"))
            + offset,
        )
        .withColumn(
            "_table_shift",
            F.sum(split_row_count).over(Window.orderBy("_file", "_split")) + offset,
        )
        .select("*", *(column.alias(name) for name, column in per_file_columns.items()))
    )
    return lookup(rows, splits_df, ["_file", "_split"], weight="_split_rows").select(
        (F.col("_scan_id") + F.col("_table_shift")).alias(ROW_ORDER_COLUMN),
        "_file",
        (F.col("_scan_id") + F.col("_file_shift")).alias("_row_in_file"),
        *per_file_columns,
        *map(quote_identifier, rows.drop("_file", "_split", "_scan_id").columns),
    )
