"""Report files: CSV and JSON-lines sinks that read back to the same rows.

CSV needs care to round-trip exactly: blanks around a franchise name are
kept (Spark's CSV writer trims them by default), NULL is an unquoted empty
field and the empty string ``""`` (the reader is told so), and the file is
read back as text and bound to the declared schema by header name, not by
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spark's writer puts NULL as an empty field and the empty string as "";
# blanks around text are kept explicitly.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field is NULL by itself; a NULL marker that never
# occurs in text keeps a quoted "" as the empty string instead of NULL. Quoted
# text may hold line breaks.
CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def relabel(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename columns to display labels; other columns keep their names."""
    return df.select([F.col(c).alias(labels.get(c, c)) for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header row."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``, binding columns by header name.

    Every field is read as text first, so a header that lists the columns in
    another order still lands each column in the right place; the text is
    then cast to the declared type.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV report {path} lacks column(s): {', '.join(missing)}")
    as_text = StructType([StructField(name, StringType(), True) for name in header])
    raw = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .schema(as_text)
        .csv(path)
    )
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines, one object per row, NULL fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with the declared schema (fields bound by name)."""
    return spark.read.schema(schema).json(path)
