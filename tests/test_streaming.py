"""Streams: final results against DuckDB SQL, and arrival in several batches with a restart."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from shoplake.operators import finance
from shoplake.plans import jobs
from shoplake.sources.declarations import RAW_SCHEMAS
from shoplake.sources.store import LayerStore
from shoplake.streaming import streaming_sql
from shoplake.streaming.common import BatchState, arrived_files, changes, read_files, run_until_caught_up
from shoplake.streaming.hourly import hour_start, hourly_order_counts_stream
from shoplake.streaming.ingest import ingest_stream
from shoplake.streaming.order_facts import OrderFactsStream

CASES = [
    ("stream_ingest_orders", jobs.stream_ingest_orders_job, streaming_sql.STREAM_INGEST_ORDERS),
    ("stream_ingest_payments", jobs.stream_ingest_payments_job, streaming_sql.STREAM_INGEST_PAYMENTS),
    ("stream_order_facts_upsert", jobs.stream_order_facts_upsert_job,
     streaming_sql.STREAM_ORDER_FACTS_UPSERT),
    ("stream_daily_revenue", jobs.stream_daily_revenue_job, streaming_sql.STREAM_DAILY_REVENUE),
    ("stream_customer_spend", jobs.stream_customer_spend_job, streaming_sql.STREAM_CUSTOMER_SPEND),
    ("stream_hourly_order_counts", jobs.stream_hourly_order_counts_job,
     streaming_sql.STREAM_HOURLY_ORDER_COUNTS),
    ("stream_source_freshness", jobs.stream_source_freshness_job, streaming_sql.STREAM_SOURCE_FRESHNESS),
]


def ts(s):
    return dt.datetime.fromisoformat(s)


def write_batch(spark, folder, table, rows, n):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(
        os.path.join(folder, f"part-{n:03d}"))


def test_upserts_across_batches_and_restarts(spark, scratch):
    # Made-up arrivals: an order changes status later, a line arrives before its order,
    # a repeated payment, and a late order for an earlier day.
    base = tempfile.mkdtemp(prefix="arrivals-")
    paths = {t: os.path.join(base, t) for t in ("raw_orders", "raw_order_items", "raw_payments")}
    for p in paths.values():
        os.makedirs(p)
    t1, t2, t3 = ts("2024-03-01 10:00:00"), ts("2024-03-02 09:00:00"), ts("2024-03-05 09:00:00")
    write_batch(spark, paths["raw_orders"], "raw_orders", [
        ("O1", "U1", "shipped", t1, t1), ("O2", "U2", "completed", t1, t1)], 1)
    write_batch(spark, paths["raw_order_items"], "raw_order_items", [
        ("I1", "O1", "P1", 2, D("100.00")), ("I2", "O2", "P1", 1, D("100.00")),
        ("I3", "O3", "P2", 3, D("10.00"))], 1)
    write_batch(spark, paths["raw_payments"], "raw_payments", [
        ("Y1", "O1", "paypal", D("200.00"), "success", t1, t1)], 1)
    store = LayerStore(spark, scratch)
    stream = OrderFactsStream(spark, store, paths["raw_orders"], paths["raw_order_items"],
                              paths["raw_payments"], max_files_per_trigger=1)
    stream.run()
    facts = {r.order_id: r for r in stream.table("order_facts").collect()}
    assert set(facts) == {"O1", "O2"} and facts["O1"].net_order_revenue == D("200.00")

    # Later arrivals: O1 is returned with a refund, O3 arrives late for 2024-03-01, Y1 repeats.
    write_batch(spark, paths["raw_orders"], "raw_orders", [
        ("O1", "U1", "returned", t1, t2), ("O3", "U1", "completed", t1, t3)], 2)
    write_batch(spark, paths["raw_payments"], "raw_payments", [
        ("Y1", "O1", "paypal", D("200.00"), "success", t1, t1),
        ("Y2", "O1", "paypal", D("200.00"), "refunded", t2, t2)], 2)
    restarted = OrderFactsStream(spark, store, paths["raw_orders"], paths["raw_order_items"],
                                 paths["raw_payments"], max_files_per_trigger=1)
    restarted.run()
    facts = {r.order_id: r for r in restarted.table("order_facts").collect()}
    assert facts["O1"].order_status == "returned" and facts["O1"].net_order_revenue == D("0.00")
    assert facts["O1"].total_paid_amount == D("200.00") and facts["O1"].total_refunded_amount == D("200.00")
    assert facts["O3"].gross_order_amount == D("30.00")
    daily = {r.order_date: r for r in restarted.table("daily_revenue").collect()}
    day = daily[dt.date(2024, 3, 1)]
    assert (day.total_orders, day.completed_orders, day.returned_orders) == (3, 2, 1)
    assert day.total_net_revenue == D("130.00")
    spend = {r.customer_id: r for r in restarted.table("customer_spend").collect()}
    assert (spend["U1"].lifetime_orders_count, spend["U1"].lifetime_net_spend) == (2, D("30.00"))
    assert spend["U1"].customer_tier == "Occasional"


def test_ingest_quarantines_and_never_duplicates(spark, scratch):
    base = tempfile.mkdtemp(prefix="ingest-")
    t = ts("2024-03-01 10:00:00")
    write_batch(spark, base, "raw_orders", [("O1", "U1", "completed", t, t),
                                            ("O2", None, "completed", t, t)], 1)
    store = LayerStore(spark, scratch)
    first = ingest_stream(spark, base, "raw_orders", store, max_files_per_trigger=1)
    assert sorted(r.order_id for r in first.collect()) == ["O1"]
    write_batch(spark, base, "raw_orders", [("O1", "U1", "completed", t, t)], 2)
    again = ingest_stream(spark, base, "raw_orders", store, max_files_per_trigger=1)
    assert sorted(r.order_id for r in again.collect()) == ["O1", "O1"]


def test_hourly_counts_take_earliest_arrival(spark, scratch):
    base = tempfile.mkdtemp(prefix="hourly-")
    write_batch(spark, base, "raw_orders", [
        ("O1", "U1", "completed", ts("2024-03-01 10:15:00"), ts("2024-03-01 10:16:00")),
        ("O2", "U1", "completed", ts("2024-03-01 10:45:00"), ts("2024-03-01 10:46:00"))], 1)
    write_batch(spark, base, "raw_orders", [
        ("O1", "U1", "shipped", ts("2024-03-01 11:15:00"), ts("2024-03-02 00:00:00")),
        ("O3", "U1", "completed", ts("2024-03-01 09:05:00"), ts("2024-03-09 00:00:00"))], 2)
    got = {r.window_start: r.orders for r in hourly_order_counts_stream(
        spark, base, LayerStore(spark, scratch), max_files_per_trigger=1).collect()}
    assert got == {ts("2024-03-01 10:00:00"): 2, ts("2024-03-01 09:00:00"): 1}


def test_replayed_batch_is_stored_once(spark, scratch):
    from shoplake.streaming.common import stream_home
    from shoplake.streaming.ingest import read_batches

    base = tempfile.mkdtemp(prefix="replay-")
    t = ts("2024-03-01 10:00:00")
    write_batch(spark, base, "raw_orders", [("O1", "U1", "completed", t, t)], 1)
    store = LayerStore(spark, scratch)
    ingest_stream(spark, base, "raw_orders", store)
    home = stream_home(store, "ingest_raw_orders", [base])
    # Simulate the replay of batch 0 after a stop: a second attempt is written and logged.
    rows = spark.read.option("recursiveFileLookup", "true").parquet(base)
    rows.write.parquet(f"{home}/accepted/attempt=000000000000-99999999T000000000000-replay00")
    spark.createDataFrame([(0, "000000000000-99999999T000000000000-replay00")],
                          "batch_id bigint, attempt string").write.mode("append").json(f"{home}/_batches")
    # An attempt cut short before it was logged is never read.
    rows.write.parquet(f"{home}/accepted/attempt=000000000001-99999999T000000000000-partial0")
    got = read_batches(spark, f"{home}/accepted", f"{home}/_batches", "raw_orders")
    assert [r.order_id for r in got.collect()] == ["O1"]
    assert RAW_SCHEMAS["raw_orders"].fieldNames()[-1] == "ingested_at"


@pytest.mark.parametrize("stop_at", range(9))
def test_restart_after_a_stop_at_any_write(spark, scratch, monkeypatch, stop_at):
    """An order moves to another buyer and day; the run stops before one of the state writes or the commit."""
    base = tempfile.mkdtemp(prefix="stopped-")
    paths = {t: os.path.join(base, t) for t in ("raw_orders", "raw_order_items", "raw_payments")}
    t1, t2 = ts("2024-03-01 10:00:00"), ts("2024-03-02 09:00:00")
    write_batch(spark, paths["raw_orders"], "raw_orders", [("O1", "U1", "completed", t1, t1)], 1)
    write_batch(spark, paths["raw_order_items"], "raw_order_items", [("I1", "O1", "P1", 1, D("100.00"))], 1)
    write_batch(spark, paths["raw_payments"], "raw_payments", [("Y1", "O1", "paypal", D("100.00"), "success", t1, t1)], 1)
    store = LayerStore(spark, scratch)
    stream = lambda: OrderFactsStream(spark, store, *paths.values())
    stream().run()
    write_batch(spark, paths["raw_orders"], "raw_orders", [("O1", "U2", "completed", t2, t2)], 2)

    calls = []

    def stopping(method):
        def call(*args):
            calls.append(method)
            if len(calls) == stop_at + 1:
                raise RuntimeError("stopped for the test")
            return method(*args)
        return call

    with monkeypatch.context() as patch:
        patch.setattr(BatchState, "write", stopping(BatchState.write))
        patch.setattr(BatchState, "commit", stopping(BatchState.commit))
        with pytest.raises(Exception):
            stream().run()
    again = stream()
    again.run()
    assert [(r.customer_id, r.lifetime_net_spend) for r in again.table("customer_spend").collect()] == [("U2", D("100.00"))]
    assert [(str(r.order_date), r.total_orders) for r in again.table("daily_revenue").collect()] == [("2024-03-02", 1)]


def test_old_files_and_a_new_library_version_lose_nothing(spark, scratch, monkeypatch):
    base = tempfile.mkdtemp(prefix="old-files-")
    t = ts("2024-03-01 10:00:00")
    store = LayerStore(spark, scratch)
    write_batch(spark, base, "raw_orders", [("O1", "U1", "completed", t, t)], 1)
    ingest_stream(spark, base, "raw_orders", store)
    write_batch(spark, base, "raw_orders", [("O2", "U1", "completed", t, t)], 2)
    for folder, _, names in os.walk(os.path.join(base, "part-002")):
        for name in names:
            os.utime(os.path.join(folder, name), (1_600_000_000, 1_600_000_000))
    monkeypatch.setattr("shoplake.__version__", "99.0")
    assert ingest_stream(spark, base, "raw_orders", store).count() == 2
    assert spark.table("ecommerce_raw.raw_orders_arrivals").count() == 2


def test_hours_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz '2026-03-08 02:30:00' AS t").select(hour_start("t").cast("string").alias("h"))
        assert row.first().h == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch):
    """Made-up orders of one busy account; a later batch adds one more order and cancels another."""
    base = tempfile.mkdtemp(prefix="buckets-")
    paths = {t: os.path.join(base, t) for t in ("raw_orders", "raw_order_items", "raw_payments")}
    t1, t2 = ts("2024-03-01 10:00:00"), ts("2024-03-02 09:00:00")
    write_batch(spark, paths["raw_orders"], "raw_orders", [(f"O{i}", "guest", "completed", t1, t1) for i in range(300)], 1)
    write_batch(spark, paths["raw_order_items"], "raw_order_items",
                [(f"I{i}", f"O{i}", "P1", 1, D("2.00")) for i in range(301)], 1)
    write_batch(spark, paths["raw_payments"], "raw_payments", [("Y1", "O1", "paypal", D("2.00"), "success", t1, t1)], 1)
    stream = OrderFactsStream(spark, LayerStore(spark, scratch), *paths.values())
    stream.run()
    before = stream.state.snapshot()
    assert len(before["order_facts"]) == 32
    write_batch(spark, paths["raw_orders"], "raw_orders", [
        ("O300", "guest", "completed", t2, t2), ("O7", "guest", "cancelled", t1, t2)], 2)
    stream.run()
    after = stream.state.snapshot()
    rewritten = {name: sum(after[name][b] != before[name].get(b) for b in after[name]) for name in after}
    assert rewritten["items_latest"] == rewritten["payments_latest"] == 0
    assert 1 <= rewritten["order_facts"] <= 2 and rewritten["customer_spend"] == 1
    assert [tuple(r) for r in stream.table("customer_spend").collect()] == [
        ("guest", 301, D("600.00"), dt.date(2024, 3, 2), "VIP")]
    daily = {str(r.order_date): (r.total_orders, r.cancelled_orders, r.total_net_revenue, r.average_order_value)
             for r in stream.table("daily_revenue").collect()}
    assert daily == {"2024-03-01": (300, 1, D("598.00"), D("2.00")), "2024-03-02": (1, 0, D("2.00"), D("2.00"))}


def test_a_stream_names_arrived_files_without_reading_them(spark, scratch):
    """Made-up rows in a folder whose name holds pattern signs and a space, beside a file that is no Parquet."""
    base = tempfile.mkdtemp(prefix="named-")
    t = ts("2024-03-01 10:00:00")
    spark.createDataFrame([("O1", "U1", "completed", t, t)], RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(
        f"{base}/day=1 [a]{{b}}%20")
    with open(f"{base}/unread.parquet", "w") as file:
        file.write("made up for the test")
    paths = []
    run_until_caught_up(arrived_files(spark, base), lambda batch, _: paths.extend(r.path for r in batch.collect()),
                        f"{scratch}/checkpoint")
    assert len(paths) == 2
    rows = read_files(spark, [p for p in paths if "unread" not in p], RAW_SCHEMAS["raw_orders"])
    assert [tuple(r) for r in rows.collect()] == [("O1", "U1", "completed", t, t)]
    assert read_files(spark, [], RAW_SCHEMAS["raw_orders"]).schema == rows.schema


def test_order_amounts_of_lines_and_payments_add_up_in_one_shuffle(spark):
    items = spark.createDataFrame(
        [("A", "1", 2, D("3.00")), ("A", "2", None, None), ("B", "3", 1, D("5.00"))],
        "order_id string, order_item_id string, quantity bigint, line_total decimal(20,2)")
    payments = spark.createDataFrame(
        [("A", "success", D("3.00")), ("A", "refunded", D("1.00")), ("C", "failed", D("9.00"))],
        "order_id string, payment_status string, payment_amount decimal(12,2)")
    after = finance.order_amounts(items, payments)
    before = finance.order_amounts(items.where("order_id = 'B'"), payments.limit(0))
    changed = {r.order_id: tuple(r)[1:] for r in changes(before, after, "order_id").collect()}
    assert changed == {"A": (2, 2, D("3.00"), D("3.00"), D("1.00"))}
