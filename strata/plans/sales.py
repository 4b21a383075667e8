"""Sales change feeds: append-only sources -> staged datasets under quality
rules -> current state (type 1) and version history (type 2) -> totals by
region and category.

::

    customers  -> customers_staged    -> (upper-cased names) -> transformed_customers (type 1)
                                                             -> dim_customers         (type 2)
    products   -> products_staged     -> (whole-unit price)  -> transformed_products  (type 1)
                                                             -> dim_products          (type 2)
    sales_east -> append_sales_staged -> (line totals)       -> transform_sales, fact_sales (type 1)
    sales_west ---^
    fact_sales x dim_customers x dim_products -> business_sales

Every dataset lives under the lake's root; each streaming consumer has its own
checkpoint, so a stopped flow resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import scalars
from strata.operators import cdc, history, quality
from strata.sources import fs, tables
from strata.streaming import flows
from strata.streaming.flows import ChangeTarget, StagedDataset, StreamSource

CUSTOMER_RULES = {
    "rule1": "customer_id IS NOT NULL",
    "rule2": "customer_name IS NOT NULL",
    "rule3": "region IS NOT NULL",
}
PRODUCT_RULES = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
    "rule3": "price >= 0",
}
SALES_RULES = {
    "rule1": "sales_id IS NOT NULL",
    "rule2": "customer_id IS NOT NULL",
    "rule3": "product_id IS NOT NULL",
    "rule4": "quantity > 0",
}

SALES_SOURCES = ("sales_east", "sales_west")

STAGED = {
    "customers_staged": (("customers",), CUSTOMER_RULES),
    "products_staged": (("products",), PRODUCT_RULES),
    "append_sales_staged": (SALES_SOURCES, SALES_RULES),
}

DATASETS = (
    "customers_staged",
    "products_staged",
    "append_sales_staged",
    "transformed_customers",
    "transformed_products",
    "transform_sales",
    "fact_sales",
    "dim_customers",
    "dim_products",
    "business_sales",
)


# ---------------------------------------------------------------------------
# Enrichment views (stored nowhere; each consumer applies them to its stream)
# ---------------------------------------------------------------------------


def customers_enriched(df: DataFrame) -> DataFrame:
    """Customer names upper-cased by full Unicode mapping, spaces kept."""
    return df.withColumn("customer_name", scalars.upper_text("customer_name"))


def products_enriched(df: DataFrame) -> DataFrame:
    """Prices truncated toward zero to whole units (after the rules ran)."""
    return df.withColumn("price", scalars.truncate_to_int("price"))


def sales_enriched(df: DataFrame) -> DataFrame:
    """Line total = quantity x unit amount, exact decimal."""
    return df.withColumn("total_amount", scalars.line_total("quantity", "amount"))


ENRICH = {
    "customers_staged": customers_enriched,
    "products_staged": products_enriched,
    "append_sales_staged": sales_enriched,
}

# target -> (staged input, key, sequence column, change handling type)
TARGETS = {
    "transformed_customers": ("customers_staged", ("customer_id",), "last_updated", 1),
    "transformed_products": ("products_staged", ("product_id",), "last_updated", 1),
    "transform_sales": ("append_sales_staged", ("sales_id",), "sale_timestamp", 1),
    "fact_sales": ("append_sales_staged", ("sales_id",), "sale_timestamp", 1),
    "dim_customers": ("customers_staged", ("customer_id",), "last_updated", 2),
    "dim_products": ("products_staged", ("product_id",), "last_updated", 2),
}


# What depends on the list of sales sources, by dataset or flow name.
SALES_DATASETS = (
    "append_sales_staged", "transform_sales", "fact_sales", "business_sales", "daily_sales", "sales_quarantine",
)

# Targets that leave changes without a sequence value out instead of failing.
SKIP_UNORDERED = ("transformed_customers",)


@dataclass(frozen=True)
class SalesLake:
    """Sources and the folder holding every sales dataset and checkpoint.

    ``sales_sources`` feed the staged sales. Another list of them has staged
    sales, dependent datasets and checkpoints of its own, so a flow that gains a
    source rebuilds these on its next run and keeps all others.
    """

    spark: SparkSession
    root: str
    sources: Mapping[str, StreamSource]
    buckets: int = 8
    sales_sources: tuple[str, ...] = SALES_SOURCES
    _schemas: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def staging_root(self) -> str:
        return f"{self.root}/_staging"

    def _own_name(self, name: str) -> str:
        if self.sales_sources == SALES_SOURCES or name not in SALES_DATASETS:
            return name
        return f"{name}_from_{'_'.join(self.sales_sources)}"

    def place(self, name: str) -> str:
        """The folder of a dataset."""
        return f"{self.root}/{self._own_name(name)}"

    def source_names(self, staged_name: str) -> tuple[str, ...]:
        return self.sales_sources if staged_name == "append_sales_staged" else STAGED[staged_name][0]

    def checkpoint(self, flow: str) -> str:
        return f"{self.root}/_checkpoints/{self._own_name(flow)}"

    def staged(self, name: str) -> StagedDataset:
        return StagedDataset(
            name, self.place(name), f"{self.root}/_quality/{self._own_name(name)}", dict(STAGED[name][1])
        )

    def source_schema(self, staged_name: str) -> T.StructType:
        if staged_name not in self._schemas:
            first = self.source_names(staged_name)[0]
            self._schemas[staged_name] = self.sources[first].schema(self.spark)
        return self._schemas[staged_name]

    def target(self, name: str) -> ChangeTarget:
        _, keys, seq, scd = TARGETS[name]
        skipped = f"{self.root}/_quality/{self._own_name(name)}" if name in SKIP_UNORDERED else None
        return ChangeTarget(name, self.place(name), keys, seq, scd, self.first_buckets(TARGETS[name][0]), skipped_path=skipped)

    def first_buckets(self, staged_name: str) -> int:
        """How many buckets a new target of a staged dataset starts with: enough
        for all that is staged now, and never fewer than ``buckets``."""
        return max(self.buckets, -(-fs.size(self.spark, self.place(staged_name)) // flows.BUCKET_BYTES))

    def enriched_schema(self, staged_name: str) -> T.StructType:
        empty = self.spark.createDataFrame([], self.source_schema(staged_name))
        return ENRICH[staged_name](empty).schema

    # -- reading stored datasets -------------------------------------------

    def read_staged(self, name: str) -> DataFrame:
        return self.staged(name).read(self.spark, self.source_schema(name))

    def read_target(self, name: str) -> DataFrame:
        staged_name = TARGETS[name][0]
        return self.target(name).read(self.spark, self.enriched_schema(staged_name))

    def read(self, name: str) -> DataFrame:
        if name in STAGED:
            return self.read_staged(name)
        if name in TARGETS:
            return self.read_target(name)
        if name == "business_sales":
            path = self.place("business_sales")
            if not fs.exists(self.spark, path):
                return self.spark.createDataFrame(
                    [], "region STRING, category STRING, total_sales DECIMAL(33,2)"
                )
            return self.spark.read.parquet(path)
        raise KeyError(name)

    def register_views(self) -> None:
        """Name every stored dataset as a temporary view for SQL."""
        for name in DATASETS:
            self.read(name).createOrReplaceTempView(name)


def open_lake(
    spark: SparkSession, root: str, sources: Mapping[str, StreamSource], buckets: int = 8
) -> SalesLake:
    return SalesLake(spark, root.rstrip("/"), dict(sources), buckets)


def sources_in_folder(folder: str) -> dict[str, StreamSource]:
    """The four sources as Parquet files ``{name}.parquet`` in one folder."""
    return {
        name: StreamSource.parquet_file(f"{folder.rstrip('/')}/{name}.parquet")
        for name in ("customers", "products", "sales_east", "sales_west")
    }


# ---------------------------------------------------------------------------
# Flows
# ---------------------------------------------------------------------------


def stage_dataset(lake: SalesLake, name: str) -> DataFrame:
    """Stream the new source rows of a staged dataset through its rules."""
    flows.stage(
        lake.spark,
        [lake.sources[s] for s in lake.source_names(name)],
        lake.staged(name),
        lake.checkpoint(name),
    )
    return lake.read_staged(name)


def stage_customers(lake: SalesLake) -> DataFrame:
    return stage_dataset(lake, "customers_staged")


def stage_products(lake: SalesLake) -> DataFrame:
    return stage_dataset(lake, "products_staged")


def stage_sales(lake: SalesLake) -> DataFrame:
    return stage_dataset(lake, "append_sales_staged")


def maintain_target(lake: SalesLake, name: str) -> DataFrame:
    """Fold the staged changes not yet seen by this target into it."""
    staged_name = TARGETS[name][0]
    stream = lake.staged(staged_name).read_stream(lake.spark, lake.source_schema(staged_name))
    view = flows.transform_stream(stream, ENRICH[staged_name])
    flows.apply_changes(lake.spark, view, lake.target(name), lake.checkpoint(name), lake.staging_root)
    return lake.read_target(name)


def current_customers(lake: SalesLake) -> DataFrame:
    """The latest state of every customer. Changes without a change time are
    left out; ``skipped_changes`` counts them."""
    return maintain_target(lake, "transformed_customers")


def skipped_changes(lake: SalesLake) -> DataFrame:
    """Changes left out for a missing sequence value, per dataset."""
    counts = [lake.spark.read.parquet(p) for n in SKIP_UNORDERED if fs.exists(lake.spark, p := lake.target(n).skipped_path)]
    empty = lake.spark.createDataFrame([], f"dataset STRING, skipped_rows BIGINT, {flows.BATCH} INT")
    return reduce(DataFrame.unionByName, counts, empty).groupBy("dataset").agg(F.sum("skipped_rows").alias("skipped_rows"))


def current_products(lake: SalesLake) -> DataFrame:
    return maintain_target(lake, "transformed_products")


def fact_sales(lake: SalesLake) -> DataFrame:
    """Both type 1 sales targets, each from its own consumer of the view."""
    maintain_target(lake, "transform_sales")
    return maintain_target(lake, "fact_sales")


def dim_customers(lake: SalesLake) -> DataFrame:
    return maintain_target(lake, "dim_customers")


def dim_products(lake: SalesLake) -> DataFrame:
    return maintain_target(lake, "dim_products")


def sales_totals(lake: SalesLake, mode: str = "all") -> DataFrame:
    """Totals by region and category over the stored fact and histories.

    ``all`` joins every version of both histories, as the published
    ``business_sales`` does; ``current`` and ``as_of`` count each sale once.
    """
    return history.totals_by_region_and_category(
        lake.read_target("fact_sales"),
        lake.read_target("dim_customers"),
        lake.read_target("dim_products"),
        mode,
    )


def business_sales(lake: SalesLake) -> DataFrame:
    """Recompute and overwrite the totals once the upstream flows are done."""
    path = lake.place("business_sales")
    tables.recover_path_rewrites(lake.spark, path, lake.staging_root)
    tables.rewrite_path_partitions(lake.spark, path, sales_totals(lake, "all"), staging_root=lake.staging_root)
    return lake.spark.read.parquet(path)


def refresh(lake: SalesLake) -> DataFrame:
    """Run every dataset once over all available input, then report sizes."""
    for name in STAGED:
        stage_dataset(lake, name)
    for name in TARGETS:
        maintain_target(lake, name)
    business_sales(lake)
    return dataset_sizes(lake)


def dataset_sizes(lake: SalesLake) -> DataFrame:
    rows = [(name, lake.read(name).count()) for name in DATASETS]
    return lake.spark.createDataFrame(rows, "dataset STRING, row_count BIGINT")


def expectation_metrics(lake: SalesLake) -> DataFrame:
    """Rows read and failing per rule of the three staged datasets."""
    parts = [lake.staged(name).metrics(lake.spark) for name in STAGED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "rule", "input_rows", "failed_rows", "dropped_rows")


# ---------------------------------------------------------------------------
# Change-handling variants over the staged customers and products
# ---------------------------------------------------------------------------


def enriched_staged(lake: SalesLake, name: str) -> DataFrame:
    return ENRICH[name](lake.read_staged(name))


def customers_ignoring_null_updates(customers: DataFrame) -> DataFrame:
    """Current customers where a NULL in a newer change keeps the previous
    non-NULL value. Reads the source rows with a key and a change time."""
    rows = customers_enriched(
        customers.where(F.col("customer_id").isNotNull() & F.col("last_updated").isNotNull())
    )
    return cdc.scd1(rows, ["customer_id"], "last_updated", ignore_null_updates=True)


def customers_with_deletes(lake: SalesLake, is_delete: Column) -> DataFrame:
    """Current customers where a flagged change deletes the customer."""
    rows = enriched_staged(lake, "customers_staged")
    return cdc.scd1(rows, ["customer_id"], "last_updated", deletes=is_delete)


def customer_history_with_deletes(lake: SalesLake, is_delete: Column) -> DataFrame:
    """Customer history where a flagged change closes the open version."""
    rows = enriched_staged(lake, "customers_staged")
    return cdc.scd2(rows, ["customer_id"], "last_updated", deletes=is_delete)


def products_with_truncates(lake: SalesLake, is_truncate: Column) -> DataFrame:
    """Current products after discarding every change at or before the latest
    flagged truncate. The flag sees the price as staged, before it is cut to
    whole units."""
    flagged = lake.read_staged("products_staged").withColumn("_truncate", is_truncate)
    latest = cdc.scd1(products_enriched(flagged), ["product_id"], "last_updated", truncates=F.col("_truncate"))
    return latest.drop("_truncate")


def customer_region_history(lake: SalesLake) -> DataFrame:
    """Customer versions that open only when the region changes."""
    rows = enriched_staged(lake, "customers_staged")
    return cdc.scd2(rows, ["customer_id"], "last_updated", track=["region"])


def customers_subset(lake: SalesLake) -> DataFrame:
    """Current customers storing only id, region and change time; the name
    still breaks ties between changes with equal time."""
    rows = lake.read_staged("customers_staged")
    return cdc.scd1(rows, ["customer_id"], "last_updated", columns=["region", "last_updated"])


# ---------------------------------------------------------------------------
# Order status counts
# ---------------------------------------------------------------------------


def order_status_counts(lake: SalesLake, orders: StreamSource) -> DataFrame:
    """Stage the orders stream, lower-case each status and keep a running
    count per status in a stored table replaced every batch."""
    spark = lake.spark
    staged = StagedDataset("orders_staged", f"{lake.root}/orders_staged", f"{lake.root}/_quality/orders_staged", {})
    flows.stage(spark, [orders], staged, lake.checkpoint("orders_staged"))
    stream = staged.read_stream(spark, orders.schema(spark))
    statuses = stream.select(scalars.lower_text("o_orderstatus").alias("order_status"))
    path = f"{lake.root}/order_status_counts"
    flows.complete_counts(
        spark, statuses, "order_status", path, lake.checkpoint("order_status_counts"),
        lake.staging_root, count_name="order_count",
    )
    return spark.read.parquet(path)
