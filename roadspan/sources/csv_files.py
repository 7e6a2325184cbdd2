"""Spreadsheet-compatible CSV I/O: UTF-8, a header row, quotes escaped by doubling, and whitespace preserved."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, folder: str, name: str, now: datetime | None = None
) -> str:
    """Write a DataFrame in parallel to a new directory ``NAME_yyyyMMdd_HHmmss`` and return its path.

    Nulls and empty strings are both written as empty fields.
    """
    path = f"{folder}/{name}_{now or datetime.now(UTC):%Y%m%d_%H%M%S}"
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing if the header or any record does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)
