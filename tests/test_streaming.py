"""Streaming jobs: files arriving in several deliveries, with stops and restarts,
end with the batch result; replaying the feed adds nothing."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanrisk.operators import views as V
from loanrisk.sources.tables import read_table
from loanrisk.streaming import jobs as J
from loanrisk.streaming.sinks import current_table, latest_per_key, read_batches, write_batch


def deliver(df, folder, parts, order_col):
    """Split ``df`` into ``parts`` files by ``order_col`` (arrival order) under ``folder``."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def same(a, b):
    cols = sorted(a.columns)
    assert cols == sorted(b.columns)
    rows_a = sorted((tuple(r) for r in a.select(*cols).collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.select(*cols).collect()), key=repr)
    return rows_a == rows_b


@pytest.fixture()
def feed_dir(tmp_path):
    return str(tmp_path / "feed")


def run_in_deliveries(spark, df, order_col, feed_dir, runner, parts=4):
    """Stage the deliveries one by one, running (and so restarting) the job after each."""
    staged = os.path.join(feed_dir, "staged")
    deliver(df, staged, parts, order_col)
    incoming = os.path.join(feed_dir, "incoming")
    os.makedirs(incoming)
    for i in range(1, parts + 1):
        src = os.path.join(staged, f"part-{i:03d}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(incoming, f"{i:03d}-{name}"))
        runner(incoming)
    runner(incoming)  # a restart with nothing new changes nothing


def test_monthly_balances_stream_matches_batch(spark, odd, feed_dir, tmp_path):
    payments = read_table(spark, odd, "payments")
    loans = read_table(spark, odd, "loans")
    out = str(tmp_path / "out")
    run_in_deliveries(spark, payments, "created_at", feed_dir,
                      lambda p: J.run_monthly_balances(spark, J.feed_dir(spark, p, "payments", 1), loans, out))
    got = latest_per_key(read_batches(spark, f"{out}/monthly_balances"), ["loan_id", "month"])
    want = V.monthly_balances(loans, payments).filter(F.col("month").isNotNull())
    assert same(got, want)


def test_delinquency_alerts_stream_matches_batch(spark, odd, feed_dir, tmp_path):
    obs = read_table(spark, odd, "delinquencies")
    out = str(tmp_path / "out")
    run_in_deliveries(spark, obs, "created_at", feed_dir,
                      lambda p: J.run_delinquency_alerts(spark, J.feed_dir(spark, p, "delinquencies", 1), out))
    got = latest_per_key(read_batches(spark, f"{out}/alerts"), ["loan_id"])
    assert same(got, J.alerts(obs))
    # brute force over the distinct rows
    rows = {r.delinquency_id: r for r in obs.collect()}
    want = {}
    for r in rows.values():
        if r.days_past_due is not None and r.days_past_due >= 90:
            want.setdefault(r.loan_id, []).append(r)
    for r in got.collect():
        hits = want[r.loan_id]
        first = min(h.as_of_date for h in hits)
        assert r.first_alert_date == first
        assert r.days_past_due == max(h.days_past_due for h in hits if h.as_of_date == first)
        assert r.n_alert_rows == len(hits)
    assert got.count() == len(want)


def test_continuous_mode_picks_up_new_files(spark, odd, feed_dir, tmp_path):
    payments = read_table(spark, odd, "payments")
    loans = read_table(spark, odd, "loans")
    staged = os.path.join(feed_dir, "staged")
    deliver(payments, staged, 2, "created_at")
    incoming = os.path.join(feed_dir, "incoming")
    os.makedirs(incoming)
    out = str(tmp_path / "out")

    def arrive(i):
        src = os.path.join(staged, f"part-{i:03d}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(incoming, f"{i:03d}-{name}"))

    arrive(1)
    query = J.run_monthly_balances(spark, J.feed_dir(spark, incoming, "payments"), loans, out, every="1 second")
    try:
        query.processAllAvailable()
        arrive(2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = latest_per_key(read_batches(spark, f"{out}/monthly_balances"), ["loan_id", "month"])
    want = V.monthly_balances(loans, payments).filter(F.col("month").isNotNull())
    assert same(got, want)


def test_replayed_batch_is_read_once(spark, tmp_path):
    path = str(tmp_path / "sink")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    write_batch(df, path, 0)
    write_batch(df, path, 0)  # the same batch written again after a restart
    write_batch(df.filter("k = 1"), path, 1)
    # an attempt that died before committing is never read
    df.write.parquet(f"{path}/batch_id=2/attempt=aunfinished")
    got = read_batches(spark, path)
    assert sorted((r.k, r.batch_id) for r in got.collect()) == [(1, 0), (1, 1), (2, 0)]


def test_current_table_follows_the_batches(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, v string"
    assert current_table(spark, path, schema, ["k"]).count() == 0
    expected = {}
    for batch, rows in enumerate([[(1, "a"), (2, "a")], [(2, "b")], [(3, "c"), (1, None)]]):
        write_batch(spark.createDataFrame(rows, schema), path, batch)
        expected |= dict(rows)
        if batch != 1:  # two batches are taken up at once
            for _ in range(2):
                assert dict(map(tuple, current_table(spark, path, schema, ["k"]).collect())) == expected
