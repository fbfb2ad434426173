"""Registers the fact table in the session catalog for SQL access."""

from postlens import schemas
from postlens.sources.table import WRITE_ID, parse_partition_values
from postlens.warehouse.fact import PARTITION_COLUMNS, FactTable


class SqlFactTable:
    """Exposes the fact table under a database and table name.

    It is a view of the 31 fact columns over an external table, ``<name>_writes``, whose partitions
    track the fact table's commits, so SQL queries never see an uncommitted load.
    """

    def __init__(self, fact: FactTable, database: str, table_name: str = "fact_posts"):
        self._fact = fact
        self._spark = fact.spark
        self._database = _quote_identifier(database)
        self.name = f"{self._database}.{_quote_identifier(table_name)}"
        self._writes = f"{self._database}.{_quote_identifier(f'{table_name}_writes')}"
        self._registered: set[str] | None = None

    def refresh(self) -> None:
        """Create the table if needed and sync its partitions with committed loads and rewrites.

        Only the first call lists the catalog's partitions. Later calls apply changes incrementally.
        """
        registered, self._registered = self._registered, None
        if registered is None:
            registered = self._declare()
        committed = {folder.path for folder in self._fact.folders()}
        # The table is external, so dropping a partition does not delete its files.
        if stale := sorted(registered - committed):
            specs = ", ".join(map(_format_partition_spec, stale))
            self._spark.sql(f"ALTER TABLE {self._writes} DROP IF EXISTS {specs}")
        if added := sorted(committed - registered):
            specs = " ".join(map(_format_partition_spec, added))
            self._spark.sql(f"ALTER TABLE {self._writes} ADD IF NOT EXISTS {specs}")
        self._spark.catalog.refreshTable(self._writes)
        self._registered = committed

    def _declare(self) -> set[str]:
        """Create the database, table and view if missing, and return the registered partitions."""
        sql, path = self._spark.sql, self._fact.path
        comment = f"Posts stored in {path}"
        if not self._spark.catalog.tableExists(self._writes):
            columns = schemas.to_ddl(schemas.FACT | {WRITE_ID: "STRING"})
            partition_cols = ", ".join([*PARTITION_COLUMNS, WRITE_ID])
            db_location = _quote_string_literal(f"{path}/_database")
            sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {db_location}"
            )
            sql(
                f"CREATE TABLE IF NOT EXISTS {self._writes} ({columns}) USING parquet"
                f" PARTITIONED BY ({partition_cols}) LOCATION {_quote_string_literal(path)} COMMENT {_quote_string_literal(comment)}"
            )
        elif self._spark.catalog.getTable(self._writes).description != comment:
            raise ValueError(f"{self.name} already names another table than {path}")
        view_query = f"SELECT {', '.join(schemas.FACT)} FROM {self._writes}"
        sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {view_query}")
        return {row[0] for row in sql(f"SHOW PARTITIONS {self._writes}").collect()}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(path: str) -> str:
    values = ", ".join(
        f"{name} = {_quote_string_literal(value)}"
        for name, value in parse_partition_values(path).items()
    )
    return f"PARTITION ({values})"
