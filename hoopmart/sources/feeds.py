"""Batch and streaming access to a directory of landed feeds, always with explicit schemas."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.sources.schemas import FEED_SCHEMAS

# Writer options for each feed format. JSON's default timestamp format drops microseconds.
# Uncompressed JSON is many times larger than Parquet. Gzip files are not splittable, so their
# record count is capped.
FORMATS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": 100_000,
    },
}


@dataclass(frozen=True)
class Feeds:
    """The feeds under ``folder``; each is a file or directory named ``<feed>.<format>``.

    A malformed file fails the job; Spark's default PERMISSIVE mode would produce rows of nulls.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    since: date | None = None
    before: date | None = None

    def path(self, feed: str) -> str:
        return f"{self.folder}/{feed}.{self.format}"

    def landed(
        self, *, since: date | None = None, before: date | None = None
    ) -> "Feeds":
        """Return a copy filtered to ``since <= landed_at < before`` (dates or datetimes).

        The filter is pushed down to the scan. Static feeds, such as teams, are not filtered.
        """
        return replace(self, since=since, before=before)

    def read(self, feed: str, schema: str | None = None) -> DataFrame:
        """Read the feed as a batch. ``schema`` may be a subset of the declared schema."""
        reader = self.spark.read.schema(schema or FEED_SCHEMAS[feed]).option(
            "mode", "FAILFAST"
        )
        return self._in_span(reader.load(self.path(feed), self.format))

    def stream(self, feed: str, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a stream, picking up files as they land."""
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed]).option(
            "mode", "FAILFAST"
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # Unlike a plain path, a glob also matches a single file or a directory created later.
        pattern = f"{self.folder}/{{{feed}.{self.format}}}"
        return self._in_span(reader.load(pattern, self.format))

    def land(self, feed: str, deliveries: DataFrame) -> None:
        """Append deliveries to the feed's directory as new files."""
        deliveries.write.save(
            self.path(feed), self.format, "append", **FORMATS[self.format]
        )

    def _in_span(self, deliveries: DataFrame) -> DataFrame:
        if self.since and "landed_at" in deliveries.columns:
            deliveries = deliveries.filter(F.col("landed_at") >= _moment(self.since))
        if self.before and "landed_at" in deliveries.columns:
            deliveries = deliveries.filter(F.col("landed_at") < _moment(self.before))
        return deliveries


def _moment(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal via a string, so the session time zone has no effect."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
