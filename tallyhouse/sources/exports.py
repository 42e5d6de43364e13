"""Readers and writers for external file formats: JSON records and CSV cast vote records."""

from __future__ import annotations

import csv
import logging
import re
import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.rules import MAX_RANK
from tallyhouse.sources.tables import SchemaError

log = logging.getLogger(__name__)

RANK_COLUMNS = {rank: f"rank{rank}" for rank in range(1, MAX_RANK + 1)}

_RECORD_SCHEMA = {
    "election_id": "bigint",
    "oie_id": "bigint",
    "ballot_id": "bigint",
    "precinctinfo": "string",
    **dict.fromkeys(RANK_COLUMNS.values(), "string"),
}

# `election_id` is the partition column, so it is not stored in the files.
_FILE_COLUMNS = tuple(_RECORD_SCHEMA)[1:]

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
_RECORDS_PER_FILE = 2_000_000

_CSV_FILENAME_PATTERN = re.compile(r"\.csv(\.\w+)?$", re.IGNORECASE)
_MAX_HEADER_CHARS = 10_000

# Patterns for lines that could continue, open or close a multiline quoted value.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_INSIDE_QUOTES_PATTERN = rf"\A{_QUOTED_CONTENT_PATTERN}\z"
_OPENING_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,|\r?\z)'


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. `contact_email` to `contactEmail`."""
    return re.sub(r"_(.)", lambda match: match.group(1).upper(), name)


def write_json_records(df: DataFrame, folder: str) -> None:
    """Write one JSON object per line, with camelCase keys and explicit nulls, to a new folder."""
    df.toDF(*map(camel_case, df.columns)).write.options(
        ignoreNullFields=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(folder)


def read_json_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return (row_id, json_key, json_value) for every key in the files, with values as strings."""
    return (
        spark.read.text(folder)
        .selectExpr("from_json(value, 'map<string, string>') AS record")
        .selectExpr("bigint(record['id']) AS row_id", "record")
        .selectExpr("row_id", "explode_outer(record) AS (json_key, json_value)")
    )


def write_cast_vote_records(records: DataFrame, folder: str) -> None:
    """Write CSV to a new folder, partitioned by election, quoting empty strings but not nulls."""
    records.write.partitionBy("election_id").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_cast_vote_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported CSV files, distinguishing nulls from empty strings.

    Spark substitutes `nullValue` for unquoted empty fields, then treats every field equal to it as
    null. Using a sentinel that occurs in no file preserves quoted empty strings.
    """
    return (
        spark.read.schema(
            ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_SCHEMA.items())
        )
        .options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
        .csv(folder)
        .selectExpr(*_RECORD_SCHEMA)
    )


def read_external_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read untrusted cast vote record files under a folder, with every column as a string.

    Reads files named *.csv (case-insensitive) and any others that start with the header line.
    Accepts LF or CRLF line endings and any column order. Records with the wrong number of fields
    also keep their raw text in `broken_record`. Raises `SchemaError` if a file's header is missing
    a column, or if an unclosed quote would consume subsequent records.
    """

    def read_file_group(header: str, files: list[str]) -> DataFrame:
        names = _parse_header(header)
        schema = StructType(
            [StructField(name, StringType()) for name in (*names, "broken_record")]
        )
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        records = reader.csv(files, schema, columnNameOfCorruptRecord="broken_record")
        records = records.select(*_FILE_COLUMNS, "broken_record")
        # Strip the trailing CR here, as a reader set to CRLF would also normalize it inside values.
        last_column = names[-1]
        if last_column in _FILE_COLUMNS and (
            header.endswith("\r") or last_column != "precinctinfo"
        ):
            strip_cr_expr = rf"regexp_replace(nullif({last_column}, '\r'), r'\r\z', '')"
            records = records.withColumn(last_column, F.expr(strip_cr_expr))
        return records

    file_groups = _group_files_by_header(spark, folder) or {",".join(_FILE_COLUMNS): []}
    _require_closed_quotes(
        spark, [file for files in file_groups.values() for file in files]
    )
    return reduce(
        DataFrame.union, [read_file_group(*group) for group in file_groups.items()]
    )


def _group_files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Group files by header line. Executors read the headers; one row per file is collected."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    first_line = F.expr(f"make_valid_utf8(first(left(value, {_MAX_HEADER_CHARS})))")
    headers = (
        lines.where("_metadata.file_block_start = 0")
        .groupBy("_metadata.file_path")
        .agg(first_line)
    )
    header_by_path = {urlparse(file).path: line for file, line in headers.collect()}
    file_groups = defaultdict(list)
    for uri in sorted(lines.inputFiles()):
        file, header = unquote(uri), header_by_path.get(urlparse(uri).path, "")
        if not (
            missing := [
                name for name in _FILE_COLUMNS if name not in _parse_header(header)
            ]
        ):
            file_groups[header].append(file)
        elif _CSV_FILENAME_PATTERN.search(file):
            raise SchemaError(f"File {file} lacks the columns {', '.join(missing)}.")
        else:
            log.warning("%s is not a file of cast vote records, and is left out.", file)
    return file_groups


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header.partition("\r")[0]]))


def _require_closed_quotes(spark: SparkSession, files: list[str]) -> None:
    """Validate that each multiline value is closed by the next line with an unescaped quote."""
    lines = (
        spark.read.text(files, lineSep="\n")
        .where(~F.col("value").rlike(_INSIDE_QUOTES_PATTERN))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            F.col("value").rlike(_OPENING_QUOTE_PATTERN).alias("opens"),
            F.col("value").rlike(_CLOSING_QUOTE_PATTERN).alias("closes"),
            F.expr("make_valid_utf8(left(value, 40)) AS start"),
        )
    )
    is_closed = (
        "lead(closes, 1, false) OVER (PARTITION BY file ORDER BY place) AS is_closed"
    )
    unclosed = lines.selectExpr("*", is_closed).where(
        "opens AND NOT (closes OR is_closed)"
    )
    if line := unclosed.first():
        raise SchemaError(
            f"File {unquote(line.file)} never closes the quote in {line.start!r}."
        )
