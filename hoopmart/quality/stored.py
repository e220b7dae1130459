"""Validate stored tables against their declared constraints, as a database would on insert."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.joins import missing_from, union_by_name
from hoopmart.operators.ranking import drop_null_rows
from hoopmart.plans.daily import load_star
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse import star
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicate primary keys with their row ``count``."""
    return df.groupBy(*table.key).count().filter("count > 1")


def find_orphan_keys(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return foreign key values missing from ``parent_keys``, with their row ``count``."""
    reference_counts = drop_null_rows(df, column).groupBy(column).count()
    return missing_from(reference_counts, parent_keys.toDF(column), [column])


def count_violations(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count the rows that violate each table's unique, not-null and foreign key constraints."""
    return union_by_name(
        result
        for table in tables
        for result in _check_table_constraints(warehouse, table)
    )


def check_stored_star(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the star schema from the feeds and count its constraint violations."""
    warehouse = Warehouse(spark, root)
    load_star(Feeds(spark, folder), warehouse)
    return count_violations(warehouse, star.TABLES)


def _check_table_constraints(warehouse: Warehouse, table: Table) -> Iterator[DataFrame]:
    def build_result_exprs(
        rule: str, columns: Iterable[str], count_expr: str
    ) -> list[str]:
        labels = {"table_name": table.name, "rule": rule, "columns": ", ".join(columns)}
        return [
            *(f"'{value}' AS {name}" for name, value in labels.items()),
            f"{count_expr} AS bad_rows",
        ]

    df = warehouse.read(table)
    total_expr = "coalesce(sum(count), 0)"
    yield find_duplicate_keys(df, table).selectExpr(
        *build_result_exprs("unique", table.key, total_expr)
    )
    required_columns = table.key + table.required
    null_rows = df.filter(" OR ".join(f"`{name}` IS NULL" for name in required_columns))
    yield null_rows.selectExpr(
        *build_result_exprs("not_null", required_columns, "count(*)")
    )
    for column, parent in table.references.items():
        orphans = find_orphan_keys(
            df, column, warehouse.read(parent).select(*parent.key)
        )
        yield orphans.selectExpr(
            *build_result_exprs("references", [column], total_expr)
        )
