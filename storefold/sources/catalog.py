"""Tables of the session's catalog: raw tables found by name, and models stored under theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.session import new_work_dir
from storefold.sources.raw import RawTables


class CatalogTables(RawTables):
    """The raw tables of one catalog schema, as attributes like those of ``RawTables``.

    ``renames`` maps a standard table name to the schema's own. A table is looked up when it is first used; if it
    is absent, ``LookupError`` names it.
    """

    def table(self, name: str) -> DataFrame:
        full = f"{self.root}.{self.renames.get(name, name)}"
        if not self.spark.catalog.tableExists(full):
            raise LookupError(f"table {full} (for {name}) does not exist")
        return self.spark.table(full)


def store_table(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` as the catalog table ``name`` in place of its earlier contents, and read it back.

    The new files go to a new folder first, so readers of the earlier contents are not disturbed and a failed write
    changes nothing.
    """
    spark: SparkSession = rows.sparkSession
    path = new_work_dir(spark, f"tables/{name}")
    rows.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path, source="parquet")
