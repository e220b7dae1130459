"""Publish the star schema to the relational database that serves the dashboards.

The database enforces primary and foreign keys, and one violation fails the whole batch. Spark
therefore first filters out published rows and quarantines those that would violate a constraint.
"""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_dimension, missing_from, union_by_name
from hoopmart.plans.daily import load_star
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse import star
from hoopmart.warehouse.database import CONNECTIONS, MAX_KEY_BYTES, Database
from hoopmart.warehouse.merging import MergedTable
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import Materializer, staging

log = logging.getLogger(__name__)

URL_SETTING = "spark.hoopmart.jdbc.url"

MAX_ATTEMPTS = 3

UNPUBLISHED_ROWS = Table(
    "quarantine",
    "unpublished_rows",
    "The star rows that the database could not take in the last publication, as JSON",
    "table_name string, row_key string, reason string, star_row string",
    key=("table_name", "row_key"),
)


def publish(warehouse: Warehouse, database: Database) -> DataFrame:
    """Append new star-schema rows to the database, parent tables first, and reconcile row counts."""
    parents = {parent for table in star.TABLES for parent in table.references.values()}
    published_keys: dict[Table, DataFrame] = {}
    quarantine_dfs = []
    with staging(warehouse.spark) as stage:
        for table in star.TABLES:
            database.create(table)
            published_keys[table] = _stage_published_keys(stage, database, table)
            new_rows = stage(
                _validate_new_rows(
                    warehouse.read(table), table, published_keys, database
                )
            )
            _append_with_retry(
                stage, database, table, new_rows.filter("reason IS NULL")
            )
            quarantine_dfs.append(
                _to_quarantine_rows(new_rows.filter("reason IS NOT NULL"), table)
            )
            if table in parents:
                published_keys[table] = _stage_published_keys(stage, database, table)
        table_name_col = F.explode(F.lit([table.name for table in star.TABLES])).alias(
            "table_name"
        )
        table_names = warehouse.spark.range(1).select(table_name_col)
        MergedTable(warehouse, UNPUBLISHED_ROWS).merge(
            union_by_name(quarantine_dfs), replacing=table_names
        )
    return _reconcile_row_counts(warehouse, database)


def publish_to_database(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    url: str | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Update and publish the star schema; return published and quarantined row counts per table.

    The JDBC URL comes from ``url`` or the session's ``spark.hoopmart.jdbc.url``. If neither is set,
    a local session falls back to an embedded database that other processes cannot access.
    """
    if url := url or spark.conf.get(URL_SETTING, None):
        database = Database(spark, url, connections=connections)
    else:
        database = Database.embedded(spark, connections)
    warehouse = Warehouse(spark, root)
    load_star(Feeds(spark, folder), warehouse)
    return publish(warehouse, database)


def _validate_new_rows(
    df: DataFrame,
    table: Table,
    published_keys: Mapping[Table, DataFrame],
    database: Database,
) -> DataFrame:
    """Return unpublished rows, with ``reason`` set to the constraint violation or null if valid."""
    key_columns = list(table.key)
    key_too_long = F.octet_length(F.concat_ws("", *key_columns)) > MAX_KEY_BYTES
    df = df.join(
        published_keys[table].withColumn("published", F.lit(True)), key_columns, "left"
    )
    df = df.withColumn(
        "reason", F.when(key_too_long, "the key is too long for an index")
    )
    if not database.ignores_trailing_spaces:
        df = df.filter("published IS NULL")

    for column, parent in table.references.items():
        parent_keys = (
            published_keys[parent].toDF(column).withColumn("known", F.lit(True))
        )
        orphan_reason = F.when(
            F.col("known").isNull(), f"{column} is not in {parent.name}"
        )
        df = join_dimension(df, parent_keys, [column], optional=True)
        df = df.withColumn("reason", F.coalesce("reason", orphan_reason)).drop("known")

    if database.ignores_trailing_spaces:
        trimmed_key_window = Window.partitionBy(*map(F.rtrim, key_columns)).orderBy(
            F.desc("published"), "reason", *key_columns
        )
        duplicate_reason = F.when(
            F.row_number().over(trimmed_key_window) > 1,
            "only trailing spaces set the key apart",
        )
        df = df.withColumn("reason", F.coalesce("reason", duplicate_reason)).filter(
            "published IS NULL"
        )
    return df


def _to_quarantine_rows(df: DataFrame, table: Table) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.to_json(F.struct(*table.key)).alias("row_key"),
        "reason",
        F.to_json(F.struct(*table.columns)).alias("star_row"),
    )


def _stage_published_keys(
    stage: Materializer, database: Database, table: Table
) -> DataFrame:
    """Snapshot the published keys so that a database table is never read while being written."""
    return stage(database.read(table).select(*table.key))


def _append_with_retry(
    stage: Materializer, database: Database, table: Table, df: DataFrame
) -> None:
    """Append unpublished rows to the database, retrying on failure.

    A task that is lost after committing is rerun and hits duplicate-key errors on its own rows.
    Each retry recovers from this by anti-joining against a fresh snapshot of the published keys.
    """
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            database.append(table, df)
            return
        except (Py4JJavaError, PySparkException):
            if attempt == MAX_ATTEMPTS:
                raise
            log.warning(
                "publishing %s failed; trying again with what is still missing", table
            )
            df = missing_from(
                df, _stage_published_keys(stage, database, table), table.key
            )


def _reconcile_row_counts(warehouse: Warehouse, database: Database) -> DataFrame:
    stores = {"star_rows": warehouse, "published_rows": database}
    counts = union_by_name(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"count(*) AS {column}"
        )
        for table in star.TABLES
        for column, store in stores.items()
    )
    counts_by_table = counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in stores)
    )
    return counts_by_table.withColumn(
        "held_back_rows", F.expr("star_rows - published_rows")
    )
