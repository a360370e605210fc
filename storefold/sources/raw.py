"""The raw replica tables, one Parquet dataset per table under a root path."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Every replicated source table the models read.
SOURCE_TABLES = (
    "erp_customer",
    "erp_product",
    "erp_sale",
    "erp_sale_line",
    "erp_stock_movement",
    "shop_customers",
    "shop_variants",
    "shop_orders",
    "shop_order_lines",
    "ledger_contacts",
    "ledger_invoices",
)

# Tables of reps, addresses, shipments and purchases beside them.
REFERENCE_TABLES = ("sales_reps", "customer_address", "erp_shipment", "erp_purchase", "erp_purchase_document")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """Lazy handles on the raw tables under ``root``.

    Each attribute is a DataFrame over ``<root>/<name>.parquet``; ``renames`` maps a
    standard table name to a tenant's own name for it. Nothing is read
    until an action runs, so unused tables cost nothing and Catalyst prunes columns
    and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str, renames: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.renames = dict(renames or {})

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, self.renames.get(name, name))

    def path(self, name: str) -> str:
        return table_path(self.root, self.renames.get(name, name))

    @cached_property
    def erp_customer(self) -> DataFrame:
        return self.table("erp_customer")

    @cached_property
    def erp_product(self) -> DataFrame:
        return self.table("erp_product")

    @cached_property
    def erp_sale(self) -> DataFrame:
        return self.table("erp_sale")

    @cached_property
    def erp_sale_line(self) -> DataFrame:
        return self.table("erp_sale_line")

    @cached_property
    def erp_stock_movement(self) -> DataFrame:
        return self.table("erp_stock_movement")

    @cached_property
    def shop_customers(self) -> DataFrame:
        return self.table("shop_customers")

    @cached_property
    def shop_variants(self) -> DataFrame:
        return self.table("shop_variants")

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def shop_order_lines(self) -> DataFrame:
        return self.table("shop_order_lines")

    @cached_property
    def ledger_contacts(self) -> DataFrame:
        return self.table("ledger_contacts")

    @cached_property
    def ledger_invoices(self) -> DataFrame:
        return self.table("ledger_invoices")

    @cached_property
    def customer_address(self) -> DataFrame:
        return self.table("customer_address")

    @cached_property
    def erp_purchase(self) -> DataFrame:
        return self.table("erp_purchase")

    @cached_property
    def erp_purchase_document(self) -> DataFrame:
        return self.table("erp_purchase_document")

    @cached_property
    def erp_shipment(self) -> DataFrame:
        return self.table("erp_shipment")

    @cached_property
    def sales_reps(self) -> DataFrame:
        return self.table("sales_reps")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("pages")


def list_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Tables stored under ``root`` as ``<name>.parquet`` (file or folder): name -> path."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.endswith(".parquet"):
            out[name[: -len(".parquet")]] = table_path(root, name[: -len(".parquet")])
    return out
