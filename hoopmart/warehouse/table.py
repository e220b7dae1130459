"""Warehouse table definition and constraint checks."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, primary key and constraints.

    ``schema`` has the form ``"name type, name type"``; no space may follow a comma inside a type.
    ``references`` maps each foreign key column to its parent table, which has a single-column key.
    """

    layer: str
    name: str
    purpose: str
    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: dict[str, "Table"] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @cached_property
    def types(self) -> dict[str, str]:
        column_defs = " ".join(self.schema.split()).split(", ")
        return dict(column_def.split(" ", 1) for column_def in column_defs)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.types if name not in self.key]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. Spark optimizes away joins against it."""
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` by name and cast them to the declared types."""
        return df.selectExpr(
            *(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self.types.items())
        )

    def failing_on_repeats(self, df: DataFrame) -> DataFrame:
        """Add a lazy uniqueness check that fails the consuming job on a duplicate key."""
        counts_df = df.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {self._key_list}) AS _copies"
        )
        return counts_df.filter(
            f"IF(_copies = 1, true, {self._error('is repeated')})"
        ).drop("_copies")

    def failing_on_nulls(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, failing the consuming job on a null key or required value."""

        def require_not_null(name: str) -> str:
            return f"coalesce(`{name}`, {self._error(f'has no {name}')}) AS `{name}`"

        required = self.key + self.required
        return df.selectExpr(
            *(require_not_null(c) if c in required else f"`{c}`" for c in self.types)
        )

    @property
    def _key_list(self) -> str:
        return ", ".join(f"`{name}`" for name in self.key)

    def _error(self, message: str) -> str:
        return f"raise_error('{self}: ' || to_json(struct({self._key_list})) || ' {message}')"
