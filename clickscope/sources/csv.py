"""Headered CSV export and reload of derived tables.

Feature and score tables are handed to other tools as CSV with a header row
and no index column.  Fields that contain the separator, quotes or line
breaks are quoted, and quotes are doubled (RFC 4180), so text round-trips
unchanged.  Doubles are written with Spark's shortest round-trip formatting,
so they read back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # Nulls are written as the conventional \N marker, so they stay apart
    # from empty strings (which the reader cannot tell from an empty field).
    "nullValue": "\\N",
    "multiLine": "true",
}
# An empty string is written as a quoted empty field; the reader turns it
# back into an empty string.
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "emptyValue": '""',
    # The writer trims text by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": ""}


def write_csv_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as headered CSV files under ``path``.

    Array columns are joined with ``", "`` because CSV has no list type.
    An empty string is written quoted and a null as an empty field, so the
    two stay distinct when the files are read back.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name), ", ").alias(field.name))
        else:
            cols.append(F.col(field.name))
    writer = df.select(cols).write.mode(mode)
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(path)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read headered CSV files, with ``schema`` if given, else inferring types.

    With a declared schema, header names are checked against it and columns
    are returned in the schema's order.  Inference costs one extra pass and
    is meant for small saved tables whose producer is unknown.
    """
    reader = spark.read
    for key, value in _READ_OPTIONS.items():
        reader = reader.option(key, value)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    df = reader.option("enforceSchema", "false").schema(schema).csv(path)
    return df.select([f.name for f in schema.fields])


def read_csv_inferred(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read headered CSV inferring column types, keeping ``text_columns`` as strings.

    Inference decides a column's type from its values, so an id column
    whose values all happen to look numeric would come back as a number and
    lose leading zeros.  The inferred schema is taken once; if it typed a
    text column otherwise, the files are read again with that column
    declared as a string.
    """
    inferred = read_csv_table(spark, path)
    if all(isinstance(inferred.schema[c].dataType, T.StringType) for c in text_columns):
        return inferred
    fields = [
        T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType, True)
        for f in inferred.schema.fields
    ]
    return read_csv_table(spark, path, T.StructType(fields))
