"""Read and write CSV extracts with options that round-trip arbitrary text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are doubled as in RFC 4180. An explicit lineSep preserves carriage returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so cap their size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header row."""
    df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, quoteAll=True, **_CSV_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV extract, treating empty strings as null and failing on malformed records."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
    return reader.csv(path, schema)
