import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import rows
from strata.plans import sales
from strata.streaming import flows
from strata.streaming.flows import StreamSource

T = dt.datetime(2024, 3, 1)
SALE = "sales_id bigint, customer_id bigint, product_id bigint, quantity int, amount decimal(12,2), sale_timestamp timestamp"


def _sale(i, q, amt, h, cust=1):
    return (i, cust, 7, q, None if amt is None else Decimal(amt), T + dt.timedelta(hours=h))


def test_staged_batch_is_written_once_per_batch_id(spark, workdir):
    ds = flows.StagedDataset("s", f"{workdir}/staged", f"{workdir}/quality", dict(sales.SALES_RULES))
    batch = spark.createDataFrame([_sale(1, 1, "2.00", 0), _sale(2, 0, "1.00", 0), _sale(2, 0, "1.00", 0)], SALE)
    flows.stage_batch(spark, ds, batch, 0)
    flows.stage_batch(spark, ds, batch, 0)  # replayed after a restart
    schema = batch.schema
    assert ds.read(spark, schema).count() == 1
    metrics = {r.rule: (r.input_rows, r.failed_rows, r.dropped_rows) for r in ds.metrics(spark).collect()}
    assert metrics["rule4"] == (3, 2, 2) and metrics["rule1"] == (3, 0, 2)


def test_counts_recomputed_when_rows_were_stored_but_not_committed(spark, workdir):
    ds = flows.StagedDataset("s", f"{workdir}/staged", f"{workdir}/quality", dict(sales.SALES_RULES))
    batch = spark.createDataFrame([_sale(1, 1, "2.00", 0), _sale(2, -1, "1.00", 0)], SALE)
    flows.write_batch_partition(batch.where("quantity > 0"), ds.path, 5)  # stopped before the counts
    flows.stage_batch(spark, ds, batch, 5)
    assert ds.read(spark, batch.schema).count() == 1
    assert {r.rule: r.failed_rows for r in ds.metrics(spark).collect()}["rule4"] == 1


def test_flow_resumes_from_checkpoints_without_loss_or_repeats(spark, workdir):
    # Made-up sales in two regions, with a correction sent in the other region,
    # an exact repeat and rows that fail the rules.
    east = [_sale(1, 2, "10.00", 0), _sale(2, 1, "5.00", 1), _sale(2, 1, "5.00", 1), _sale(3, 0, "1.00", 1)]
    west = [_sale(1, 3, "10.00", 5), _sale(4, 1, None, 2), _sale(None, 1, "1.00", 2)]
    cust = [(1, "ann", "East", T - dt.timedelta(days=1)), (1, "ann", "West", T + dt.timedelta(hours=3))]
    prod = [(7, "pen", "Office", Decimal("1.99"), T - dt.timedelta(days=1))]
    src = f"{workdir}/src"
    spark.createDataFrame(cust, "customer_id bigint, customer_name string, region string, last_updated timestamp").write.parquet(f"{src}/customers")
    spark.createDataFrame(prod, "product_id bigint, product_name string, category string, price decimal(12,2), last_updated timestamp").write.parquet(f"{src}/products")
    spark.createDataFrame(east[:2], SALE).write.parquet(f"{src}/sales_east")
    spark.createDataFrame(west[:1], SALE).write.parquet(f"{src}/sales_west")
    sources = {n: StreamSource(folder=f"{src}/{n}") for n in ("customers", "products", "sales_east", "sales_west")}
    lake = sales.open_lake(spark, f"{workdir}/lake", sources, buckets=2)
    sales.refresh(lake)
    spark.createDataFrame(east[2:], SALE).write.mode("append").parquet(f"{src}/sales_east")
    spark.createDataFrame(west[1:], SALE).write.mode("append").parquet(f"{src}/sales_west")
    sizes = {r.dataset: r.row_count for r in sales.refresh(lake).collect()}
    assert sizes["append_sales_staged"] == 5  # 1, 2, 2 (repeat), 1 (west), 4
    fact = {r.sales_id: (r.quantity, r.total_amount) for r in lake.read("fact_sales").collect()}
    assert fact == {1: (3, Decimal("30.00")), 2: (1, Decimal("5.00")), 4: (1, None)}
    # A second run with no new input changes nothing.
    again = {r.dataset: r.row_count for r in sales.refresh(lake).collect()}
    assert again == sizes
    totals = {(r.region, r.category): r.total_sales for r in lake.read("business_sales").collect()}
    # Each sale counts once per customer version (two) and product version (one).
    assert totals == {("East", "Office"): Decimal("35.00"), ("West", "Office"): Decimal("35.00")}
    current = {(r.region, r.category): r.total_sales for r in sales.sales_totals(lake, "current").collect()}
    assert current == {("West", "Office"): Decimal("35.00")}
    as_of = {(r.region, r.category): r.total_sales for r in sales.sales_totals(lake, "as_of").collect()}
    assert as_of == {("East", "Office"): Decimal("5.00"), ("West", "Office"): Decimal("30.00")}


def test_running_counts_survive_a_restart(spark, workdir):
    src = f"{workdir}/orders"
    spark.createDataFrame([("O",), ("F",), (None,)], "o_orderstatus string").write.parquet(src)
    lake = sales.open_lake(spark, f"{workdir}/lake", {})
    orders = StreamSource(folder=src)
    sales.order_status_counts(lake, orders)
    spark.createDataFrame([("O",), ("o",)], "o_orderstatus string").write.mode("append").parquet(src)
    out = sales.order_status_counts(lake, orders)
    assert rows(out) == [(None, 1), ("f", 1), ("o", 3)]


def test_stream_views_use_no_python_workers(spark):
    df = spark.createDataFrame([_sale(1, 2, "1.50", 0)], SALE)
    plan = sales.sales_enriched(df).withColumn("x", F.col("total_amount"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_change_target_keeps_its_layout(spark, workdir):
    src = f"{workdir}/src"
    spark.createDataFrame([(1, "a", "East", T)], "customer_id bigint, customer_name string, region string, last_updated timestamp").write.parquet(f"{src}/customers")
    lake = sales.open_lake(spark, f"{workdir}/lake", {"customers": StreamSource(folder=f"{src}/customers")}, buckets=3)
    sales.stage_dataset(lake, "customers_staged")
    sales.maintain_target(lake, "transformed_customers")
    assert lake.target("transformed_customers").layout(spark)[1] == 3
    bigger = sales.open_lake(spark, f"{workdir}/lake", lake.sources, buckets=5)
    assert bigger.target("transformed_customers").layout(spark)[1] == 3  # until it has outgrown them


def test_source_reads_a_folder_of_part_files_of_any_age(spark, workdir):
    path = f"{workdir}/customers.parquet"
    spark.range(30).repartition(3).write.parquet(path)
    source = StreamSource.parquet_file(path)

    def read():
        target = source.read(spark).writeStream.format("parquet").option("path", f"{workdir}/out")
        flows.run_until_caught_up(target, f"{workdir}/checkpoint")
        return spark.read.parquet(f"{workdir}/out").count()

    assert source.read_batch(spark).count() == 30 and read() == 30
    spark.range(30, 31).coalesce(1).write.mode("append").parquet(path)
    newest = max((os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")), key=os.path.getmtime)
    old = os.path.getmtime(newest) - 30 * 86400
    os.utime(newest, (old, old))
    assert read() == 31


def test_staged_dataset_without_rows_can_be_streamed(spark, workdir):
    staged = flows.StagedDataset("s", f"{workdir}/none", f"{workdir}/quality", {})
    rows_in = staged.read_stream(spark, spark.range(1).schema)
    flows.run_until_caught_up(rows_in.writeStream.format("noop"), f"{workdir}/checkpoint")
    assert staged.read(spark, spark.range(1).schema).count() == 0


def test_customers_without_a_change_time_are_skipped_and_counted(spark, workdir):
    changes = [(1, "ann", "East", T), (1, "bob", "West", None), (2, "eve", "West", None)]
    src = f"{workdir}/src/customers"
    lake = sales.open_lake(spark, f"{workdir}/lake", {"customers": StreamSource(folder=src)})
    for part in (changes[:2], changes[2:]):
        spark.createDataFrame(part, "customer_id bigint, customer_name string, region string, last_updated timestamp").write.mode("append").parquet(src)
        sales.stage_customers(lake)
        found = sales.current_customers(lake)
        assert rows(found) == [(1, "ANN", "East", T)]
    assert rows(sales.skipped_changes(lake)) == [("transformed_customers", 2)]


def test_catalog_table_brings_old_files(spark, workdir):
    name = "t_" + os.path.basename(workdir).replace("-", "_")
    spark.range(3).coalesce(1).write.option("path", f"{workdir}/table").saveAsTable(name)
    source = StreamSource(table=name)

    def read():
        flows.run_until_caught_up(source.read(spark).writeStream.format("parquet").option("path", f"{workdir}/out"), f"{workdir}/checkpoint")
        return spark.read.parquet(f"{workdir}/out").count()

    assert read() == 3
    before = set(os.listdir(f"{workdir}/table"))
    spark.range(3, 5).coalesce(1).write.mode("append").saveAsTable(name)
    for added in set(os.listdir(f"{workdir}/table")) - before:
        if added.endswith(".parquet"):
            old = os.path.getmtime(f"{workdir}/table/{added}") - 10 * 86400
            os.utime(f"{workdir}/table/{added}", (old, old))
    assert read() == 5
