"""Read and write CSV folders with a header row and RFC 4180 quoting."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallymill.sources.filesystem import replacing

# Spark's defaults escape quotes with a backslash and trim values on write; both would alter the data.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, *, replace: bool = False) -> None:
    """Write UTF-8 CSV files. Fails if the folder already exists, unless ``replace`` is set."""
    with (
        replacing(df.sparkSession, folder) if replace else nullcontext(folder)
    ) as output_path:
        df.write.csv(output_path, mode="errorifexists", lineSep="\n", **_CSV_OPTIONS)


def read_csv_strict(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, matching columns by position and failing on malformed records.

    Values may contain line breaks, so files are not splittable: each is read by one task, just as it was written.
    """
    return spark.read.csv(
        folder,
        schema=schema,
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )


def read_csv_permissive(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files from any tool, with LF or CRLF line endings. Values that do not match their type become null."""
    return spark.read.csv(path, schema=schema, multiLine=True, **_CSV_OPTIONS)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share the same columns and infer the schema, at the cost of an extra pass."""
    return spark.read.csv(path, inferSchema=True, **_CSV_OPTIONS)


def read_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share the same columns, normalizing inferred types to nullable bigint, double or string."""
    schema = StructType(
        [
            _normalize_field_type(field)
            for field in read_csv_inferred(spark, path).schema
        ]
    )
    return spark.read.csv(path, schema=schema, **_CSV_OPTIONS)


def _normalize_field_type(field: StructField) -> StructField:
    if isinstance(field.dataType, IntegralType):
        return StructField(field.name, LongType())
    return StructField(
        field.name,
        DoubleType() if isinstance(field.dataType, NumericType) else StringType(),
    )
