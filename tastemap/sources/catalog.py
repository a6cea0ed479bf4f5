"""Named wide-column tables, stored as Parquet with one row per cell.

The table ``namespace:name`` maps to the versioned directory ``namespace/name.cells`` in a warehouse, which defaults
to the session's. Any process with the warehouse path can find it without a metastore. Names are case-insensitive.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tastemap.sources.versions import is_published, publish_folder, read_current

CELL_KEY = ("row_key", "col_family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "cell_value")


class TableNotFoundError(FileNotFoundError):
    """Raised when no table has the given name."""


def _normalize_table_name(name: str) -> str:
    """Validate a table name and normalize ``namespace:table`` to ``namespace.table``."""
    if not re.fullmatch(r"\w+([.:]\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores.")
    return name.replace(":", ".")


def _get_table_location(spark: SparkSession, table: str, warehouse: str | None) -> str:
    warehouse_dir = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse_dir.rstrip('/')}/{_normalize_table_name(table).lower().replace('.', '/')}.cells"


def read_cells(
    spark: SparkSession, table: str, warehouse: str | None = None
) -> DataFrame:
    """Read all cells of ``table`` from the warehouse, falling back to a table or view in Spark's catalog."""
    if is_published(spark, location := _get_table_location(spark, table, warehouse)):
        return read_current(spark, location)
    if spark.catalog.tableExists(_normalize_table_name(table)):
        return spark.table(_normalize_table_name(table)).select(*CELL_COLUMNS)
    raise TableNotFoundError(
        f"There is no table {table}, neither at {location} nor in Spark's catalog."
    )


def replace_cells(cells: DataFrame, table: str, warehouse: str | None = None) -> str:
    """Overwrite ``table`` with ``cells``, creating it and its namespace if needed, and return the new version's path.

    The new version becomes visible only once it is fully written. Until then the previous version stays readable,
    so ``cells`` can be derived from it. Its files are retained afterwards.
    """
    spark = cells.sparkSession
    name = _normalize_table_name(table)
    if spark.catalog.tableExists(name) and not set(CELL_COLUMNS) <= set(
        spark.table(name).columns
    ):
        raise ValueError(
            f"{name} exists in Spark's catalog and is not a table of cells."
        )
    return publish_folder(
        spark,
        _get_table_location(spark, table, warehouse),
        cells.select(*CELL_COLUMNS).write.parquet,
    )
