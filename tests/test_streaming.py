"""Incremental loading of new ledger files."""

# Rows built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerspark.plans import jobs
from ledgerspark.sources.store import fact_store_by_month, open_fact_store, superseded_paths
from ledgerspark.streaming import load_new_files
from ledgerspark.streaming.ledger_feed import load_ledger_feed
from tests.tables import ledger, table


def _stored(spark, store_dir):
    stored = open_fact_store(spark, store_dir, ["gl_actuals"])["gl_actuals"]
    return sorted((r["fiscal_month"], float(r["amount_base"])) for r in stored.collect())


def test_new_files_are_loaded_once(spark, tmp_path):
    incoming, store_dir, checkpoint = (str(tmp_path / p) for p in ("incoming", "store", "checkpoint"))
    table(spark, "gl_actuals", [ledger("2024-01", 1, 1, 10), ledger("2024-01", 1, 1, 10)]).write.parquet(
        incoming + "/batch1")
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    assert _stored(spark, store_dir) == [("2024-01", 10.0), ("2024-01", 10.0)]
    # A restart with nothing new changes nothing.
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    assert len(_stored(spark, store_dir)) == 2
    table(spark, "gl_actuals", [ledger("2024-3", 1, 1, 5)]).write.parquet(incoming + "/batch2")
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    assert _stored(spark, store_dir) == [("2024-01", 10.0), ("2024-01", 10.0), ("2024-3", 5.0)]


def test_arrivals_are_read_beside_the_stored_rows(spark, tmp_path):
    incoming, store_dir, checkpoint = (str(tmp_path / p) for p in ("incoming", "store", "checkpoint"))
    stored = table(spark, "gl_actuals", [ledger("2024-01", 1, 1, n) for n in range(5)])
    fact_store_by_month({"gl_actuals": stored}, store_dir, ["gl_actuals"])
    # An extract with other number types than the declared ones.
    arrived = table(spark, "gl_actuals", [ledger("", 1, 1, 9)])
    arrived.withColumns({"dept_id": arrived["dept_id"].cast("int"), "amount_base": arrived["amount_base"].cast("double")}).write.parquet(
        incoming + "/batch1")
    for _ in range(2):
        load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
        assert _stored(spark, store_dir) == [("", 9.0)] + [("2024-01", float(n)) for n in range(5)]


def test_a_full_load_replaces_corrected_labels(spark, tmp_path):
    for label in ("2024-3", "2024-03"):
        rows = [ledger(label, 1, 1, 1), ledger("", 1, 1, 2), ledger(None, 1, 1, 3)]
        manifest = fact_store_by_month({"gl_actuals": table(spark, "gl_actuals", rows)}, str(tmp_path), ["gl_actuals"])
        assert {(r["fiscal_month"], r["row_count"]) for r in manifest.collect()} == {(label, 1), ("", 1), (None, 1)}
        assert open_fact_store(spark, str(tmp_path), ["gl_actuals"])["gl_actuals"].count() == 3


def test_a_full_load_takes_the_place_of_what_arrived_before(spark, tmp_path):
    incoming, store_dir, checkpoint = (str(tmp_path / p) for p in ("incoming", "store", "checkpoint"))
    rows = [ledger("2024-01", 1, 1, n) for n in range(6)]
    fact_store_by_month({"gl_actuals": table(spark, "gl_actuals", rows[:5])}, store_dir, ["gl_actuals"])
    table(spark, "gl_actuals", rows[5:]).write.parquet(incoming + "/batch1")
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    assert len(_stored(spark, store_dir)) == 6
    fact_store_by_month({"gl_actuals": table(spark, "gl_actuals", rows)}, store_dir, ["gl_actuals"])
    assert _stored(spark, store_dir) == [("2024-01", float(n)) for n in range(6)]
    # A restart adds nothing, and a file that comes after the full load is read beside it.
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    assert len(_stored(spark, store_dir)) == 6
    table(spark, "gl_actuals", [ledger("2024-02", 1, 1, 9)]).write.parquet(incoming + "/batch2")
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    assert len(_stored(spark, store_dir)) == 7
    assert sorted("load-" in path for path in superseded_paths(spark, store_dir, "gl_actuals")) == [False, True]


def test_a_batch_written_twice_is_read_once(spark, tmp_path):
    incoming, store_dir, checkpoint = (str(tmp_path / p) for p in ("incoming", "store", "checkpoint"))
    table(spark, "gl_actuals", [ledger("2024-01", 1, 1, 1)]).write.parquet(incoming + "/batch1")
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    # Without its confirmation the batch counts as unfinished, as after a failure between write and confirmation.
    for name in os.listdir(f"{checkpoint}/commits"):
        os.remove(f"{checkpoint}/commits/{name}")
    load_new_files(spark, incoming + "/*", store_dir, checkpoint).awaitTermination()
    assert len(os.listdir(f"{store_dir}/gl_actuals/arrivals")) == 2
    assert _stored(spark, store_dir) == [("2024-01", 1.0)]


def posting(month, amount, posted):
    return (*ledger(month, 1, 1, amount)[:-1], posted)


@pytest.mark.parametrize("day", [1, 15, 28])
def test_history_and_feed_make_one_ledger(spark, tmp_path, day):
    path, store_dir = str(tmp_path / "gl"), str(tmp_path / "store")
    rows = [posting("2024-01", 10, dt.datetime(2024, 2, 3)), posting("2024-01", 10, dt.datetime(2024, 2, 3)),
            posting("2024-01", None, dt.datetime(2024, 2, 20)), posting("", 5, dt.datetime(2024, 2, 15)), posting(None, 7, dt.datetime(2024, 2, 14, 23, 59))]
    table(spark, "gl_actuals", rows).write.parquet(path)
    for _ in range(2):
        found = {r["fiscal_month"]: r for r in load_ledger_feed(spark, path, store_dir, dt.datetime(2024, 2, day)).collect()}
        assert {m: (r["stored_rows"] + r["streamed_rows"], r["amount"], r["last_posted_at"]) for m, r in found.items()} == {
            "2024-01": (3, 20.0, dt.datetime(2024, 2, 20)), "": (1, 5.0, dt.datetime(2024, 2, 15)), None: (1, 7.0, dt.datetime(2024, 2, 14, 23, 59))}
        assert [found[m]["stored_rows"] for m in ("2024-01", "", None)] == {1: [0, 0, 0], 15: [2, 0, 1], 28: [3, 1, 1]}[day]
    # A late file counts whatever its dates, and only once.
    table(spark, "gl_actuals", [posting("2023-12", 1, dt.datetime(2024, 1, 2))]).write.mode("append").parquet(path)
    for _ in range(2):
        total = load_ledger_feed(spark, path, store_dir, dt.datetime(2024, 2, day)).groupBy().sum("stored_rows", "streamed_rows").first()
        assert sum(total) == 6


def test_the_given_ledger_is_stored_whole(spark, sf0001, out_dir):
    found = jobs.ledger_feed_load(spark, sf0001, out_dir=out_dir)
    given = spark.read.parquet(f"{sf0001}/gl_actuals.parquet")
    totals = found.selectExpr("sum(stored_rows)", "sum(streamed_rows)", "round(sum(amount), 2)").first()
    assert (totals[0], totals[1]) == tuple(given.selectExpr("count_if(posted_at < '2026-01-01')", "count_if(posted_at >= '2026-01-01')").first())
    assert totals[2] == float(given.selectExpr("sum(amount_base)").first()[0])
