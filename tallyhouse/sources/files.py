"""File sources and sinks with declared schemas: Parquet, CSV staging files, JSON, ORC.

CSV staging is lossless: ';' separator, header in every file, UTF-8, quoting of values
holding the separator, quotes or line breaks (quotes doubled), ``\\N`` for NULL so that
'' and NULL stay apart, no whitespace trimming, and microsecond UTC timestamps. Reads
never infer a schema and fail on malformed lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.errors import SchemaMismatchError

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "",
                    "enforceSchema": "false"}  # a file whose header differs from the first one's fails the read
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}
FORMATS = ("parquet", "csv", "json", "orc")
# Text is several times larger than the columnar formats unless it is compressed. One task reads a
# compressed file, so files are kept small enough for parallel reads.
COMPRESSED_TEXT = {"compression": "gzip", "maxRecordsPerFile": "500000"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write ``df`` as staging CSV; nothing is written for an empty batch. True if written."""
    if df.isEmpty():
        return False
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return True


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the staged files."""
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        return []
    return first[0].split(CSV_OPTIONS["sep"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged CSV with a declared schema; the header decides which columns are present.

    Columns named by the header are parsed with their declared types (a value that does
    not parse, or a line with the wrong number of fields, fails the read); declared
    columns absent from the header are NULL. A header column the schema does not
    declare is an error.
    """
    header = csv_header(spark, path)
    declared = {f.name: f for f in schema.fields}
    unknown = [c for c in header if c not in declared]
    if unknown:
        raise SchemaMismatchError(f"staged file has undeclared columns {unknown}")
    file_schema = T.StructType([declared[c] for c in header])
    df = spark.read.schema(file_schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def write_format(df: DataFrame, fmt: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` compressed in one of the supported formats (CSV with the staging options)."""
    if fmt == "csv":
        df.write.mode(mode).options(**CSV_OPTIONS, **COMPRESSED_TEXT).csv(path)
    elif fmt == "json":
        df.write.mode(mode).options(**JSON_OPTIONS, **COMPRESSED_TEXT).json(path)
    elif fmt in ("parquet", "orc"):
        df.write.mode(mode).format(fmt).option("compression", "zstd").save(path)
    else:
        raise SchemaMismatchError(f"unsupported format {fmt!r}")


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of any supported format with a declared schema, failing on mismatch."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(path)
    if fmt in ("parquet", "orc"):
        df = spark.read.format(fmt).load(path)
        return conform_to(df, schema)
    raise SchemaMismatchError(f"unsupported format {fmt!r}")


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns; a missing column or a different type is an error."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [f.name for f in schema.fields if actual.get(f.name) != f.dataType]
    if problems:
        raise SchemaMismatchError(f"columns {problems} are missing or differ from the declared schema")
    return df.select(*[f.name for f in schema.fields])


def read_formats(spark: SparkSession, folders: Sequence[tuple[str, str]], schema: T.StructType) -> DataFrame:
    """Union of several (format, folder) reads, with a ``source_format`` column."""
    out = None
    for fmt, path in folders:
        part = read_format(spark, fmt, path, schema).withColumn("source_format", F.lit(fmt))
        out = part if out is None else out.unionByName(part)
    return out
