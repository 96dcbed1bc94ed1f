"""Merges into stored tables equal one build from all rows, in whatever order loads arrive."""

import json

import pytest
from pyspark.sql import functions as F

from feedforge.plans import bars, merges, payments
from feedforge.session import run_folder
from feedforge.sources.tables import read_table


def rows(frame, *dropped):
    return sorted(map(tuple, frame.drop("change", *dropped).collect()), key=str)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_bars_merged_in_two_halves_equal_one_build(spark, odd_dir, order):
    raw = bars.raw_downloads(read_table(spark, odd_dir, "bar_raw"))
    half = [raw.where(F.pmod(F.xxhash64("value"), F.lit(2)) == i) for i in order]
    table = merges.bar_table(spark, run_folder(spark, "test_bars"), parts=4)
    table.replace(bars.latest_bars(half[0]))
    merged = merges.merge_bars(table, half[1], half[0])
    assert rows(merged) == rows(bars.current_bars_frame(read_table(spark, odd_dir, "bar_raw")))
    before = table.folders()
    again = merges.merge_bars(table, half[1], raw)
    assert again.where("change != 'kept'").isEmpty() and table.folders() == before


def test_a_merge_writes_only_changed_parts_and_texts_decide_ties(spark):
    """Made-up bars: two downloads of one load time hold the same hour."""
    def load(close, at="2020-01-02 00:00:00", ticker="A"):
        return (json.dumps([{"Datetime": "2020-01-01T09:30:00", "Close": close}]), ticker, at)

    def downloads(*found):
        return spark.createDataFrame(list(found), "value string, _ticker string, at string").select("value", "_ticker", F.col("at").cast("timestamp_ntz").alias("loaded_ts"))

    stored = downloads(*(load(i, ticker=t) for i, t in enumerate("ABCDEFGH", 10)))
    table = merges.bar_table(spark, run_folder(spark, "test_bars"), parts=8)
    table.replace(bars.latest_bars(stored))
    before = table.folders()
    batch = downloads(load(9), load(50, ticker="B"), load(99, "2020-01-01 00:00:00", "C"), load(1, ticker="Z"))
    got = {r._ticker: (r.close, r.change) for r in merges.merge_bars(table, batch, stored).collect()}
    assert got["A"] == (9.0, "updated") and got["B"] == (50.0, "updated")  # "9" and "50" are the larger texts
    assert got["C"] == (12.0, "kept") and got["Z"] == (1.0, "inserted") and len(got) == 9
    parts = {r[0] for r in spark.createDataFrame([(t,) for t in "ABZ"], "_ticker string").select(
        "_ticker", F.lit("2020-01-01 09:30:00").cast("timestamp_ntz").alias("datetime")).select(table.part()).collect()}
    assert {p for p, folder in table.folders().items() if before.get(p) != folder} == parts


def test_late_payment_loads_equal_a_full_replay(spark, odd_dir):
    raw = read_table(spark, odd_dir, "payment_raw")
    third = F.pmod(F.xxhash64("value", "_loaded_at"), F.lit(3))
    history = merges.StatusHistory(spark, run_folder(spark, "test_history"), parts=4)
    for i in (1, 2, 0):
        known = None if i == 1 else {r.transaction_id for r in payments.status_observations(raw.where(third == i)).collect()}
        after = history.add(raw.where(third == i))
        if known is not None:
            assert {r.transaction_id for r in after.where("change != 'kept'").collect()} <= known
    assert rows(after) == rows(payments.transaction_status_history_frame(raw))
    assert history.add(raw.where(third == 2)).where("change != 'kept'").isEmpty()


def test_default_late_load(spark, sf_dir):
    assert rows(merges.history_late_load(spark, sf_dir)) == rows(payments.transaction_status_history_frame(read_table(spark, sf_dir, "payment_raw")))
