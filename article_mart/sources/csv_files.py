"""CSV exports in and out.

``read_export_lines`` reads UTF-8 exports with doubled quotes and quoted newlines,
each by its own header, and counts the fields of every record.

``write_results_csv`` stores a result so that reading it back gives the same
values: whitespace is never trimmed, quotes are doubled, newlines stay inside
quoted fields, and NULL is written as the marker ``\\N`` so that it stays
distinct from an empty string.  A text that reads like the marker gets one more
backslash in front, which reading takes off again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_mart.schemas import CONFORMED_COLUMNS
from article_mart.sources.exports import header_names

NULL_MARKER = "\\N"

RESULT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
}


def write_results_csv(df: DataFrame, folder: str) -> None:
    """Replace the folder's contents with ``df`` as CSV files with a header."""
    marked = [
        F.when(F.col(f"`{f.name}`").rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), f"`{f.name}`")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema
    ]
    df.select(marked).write.mode("overwrite").options(**RESULT_OPTIONS).csv(folder)


def read_results_csv(spark: SparkSession, folder: str, columns) -> DataFrame:
    """Read a results folder back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    stored = (
        spark.read.options(**RESULT_OPTIONS, multiLine=True, emptyValue="")
        .schema(schema)
        .csv(folder)
    )
    return stored.select([F.regexp_replace(f"`{c}`", r"\A\\(\\+N)\z", "$1").alias(c) for c in columns])


class OverlongRowError(ValueError):
    """An export record has more fields than its header."""


def read_export_lines(spark: SparkSession, paths) -> DataFrame:
    """Read CSV exports of any headers in one pass, conformed to the loader columns.

    Each file has its own header.  A record with more fields than that fails the read,
    also if the extra ones are empty; a shorter one is filled up with NULL.  Every value
    is text as it stands in the file.  Returns ``export_file``, ``line_no`` (from 1, in the
    order of the file, blank lines not counted) and the conformed columns.
    """
    # Read as if there were one column, records of several fields come back whole, and a
    # multi-line file is read by one task from its beginning to its end.
    records = (
        spark.read.options(
            header=False,
            multiLine=True,
            quote='"',
            escape='"',
            mode="PERMISSIVE",
            encoding="UTF-8",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue="\u0000no-null-token",
            columnNameOfCorruptRecord="record",
        )
        .schema("only_field string, record string")
        .csv(list(paths) if not isinstance(paths, str) else paths)
        .select(F.col("_metadata.file_path").alias("export_file"), "only_field", "record")
    )
    columns = ", ".join(f"{c} string" for c in CONFORMED_COLUMNS)
    return records.mapInArrow(_conformed_records, f"export_file string, line_no bigint, {columns}")


# A field in quotes, whose end may be missing in the last one, or a plain field.
_FIELD = re.compile(r'(?:^|,)(?:"((?:[^"]+|"")*)(?:"([^,]*)|\Z)|([^,]*))')


def split_record(record: str) -> list[str]:
    """The fields of one CSV record."""
    fields = []
    for quoted, rest, plain in _FIELD.findall(record):
        fields.append(plain or quoted.replace('""', '"') + rest)
    return fields


def _conformed_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file, header, places, line = None, [], [], 0
    for batch in batches:
        rows = []
        for name, only, record in zip(*(column.to_pylist() for column in batch.columns)):
            fields = [only] if record is None else split_record(record)
            if name != file:
                file, line = name, 0
                header = [field or "" for field in fields]
                header[0] = header[0].lstrip("\ufeff")
                places = [header.index(c) if c else len(header) for c in header_names(header).values()]
                continue
            line += 1
            if len(fields) > len(header):
                raise OverlongRowError(f"{file}: record {line} has {len(fields)} fields, its header {len(header)}")
            fields += [None] * (len(header) + 1 - len(fields))
            rows.append((file, line, *[fields[place] for place in places]))
        kinds = [pa.string(), pa.int64(), *[pa.string()] * len(CONFORMED_COLUMNS)]
        values = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds)], ["export_file", "line_no", *CONFORMED_COLUMNS])
