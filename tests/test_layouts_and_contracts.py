"""Table layouts, publishing across sessions, and edge cases of single jobs, on small made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedforge.plans import payments
from feedforge.session import run_folder
from feedforge.sources import landing
from feedforge.sources.tables import SCHEMAS, table_path


def _landing(spark, rows):
    rows = [(p, c, dt.datetime(2022, 1, 3, 10, m, 0, 123456), len(c)) for p, c, m in rows]
    return spark.createDataFrame(rows, SCHEMAS["landing_files"])


def test_landing_write_keeps_microseconds(spark):
    at = dt.datetime(2022, 1, 3, 10, 0, 0, 123456)
    rows = spark.createDataFrame([("[]", at, "bars", "AAA", dt.date(2022, 1, 3))], "payload string, modified_at timestamp_ntz, feed string, entity string, ds date")
    root = run_folder(spark, "landing_store")
    landing.write_landing(rows, root)
    assert landing.read_landing(spark, root).first().modified_at == at


def test_new_landing_store_starts_no_process_per_payload(spark, tmp_path):
    at, day = dt.datetime(2022, 1, 3, 10), dt.date(2022, 1, 3)
    schema = "payload string, modified_at timestamp_ntz, feed string, entity string, ds date"
    # Names made up for the test: those that folder names escape, and missing ones.
    entities = [" a b ", "007", "a+b", "a%20b", "a=b:c/d", "x\ny", "\u00e9", None]
    rows = {(f"first\n\"{e}\"", at, feed, e, day) for e in entities for feed in ("bars", "news")} | {("", None, "bars", "A", None)}
    root = f"{tmp_path}/store"
    landing.write_landing(spark.createDataFrame(list(rows), schema), root)
    # Hadoop's local file system, which starts a process for each file, would leave checksum files.
    assert not list(tmp_path.rglob("*.crc"))
    assert {tuple(r) for r in landing.read_landing(spark, root).collect()} == rows
    assert {tuple(r) for r in landing.read_landing(spark, f"{root}/feed=news").collect()} == {r for r in rows if r[2] == "news"}

    again = ("again", at, "news", "a=b:c/d", day)
    landing.write_landing(spark.createDataFrame([again], schema), root)
    assert {tuple(r) for r in landing.read_landing(spark, root).collect()} == {r for r in rows if r[2:] != again[2:]} | {again}


def test_only_one_complete_json_value_is_valid(spark):
    cases = {
        "[1]": None, ' [{"a": 1}] \n': None, '{"a":1} {"b":2}': "invalid_json", "[1] ]": "invalid_json", "[1] [2]": "invalid_json",
        '{"a":1}}': "invalid_json", "[1], [2]": "invalid_json", "[1": "invalid_json", "": "empty", "{}": "wrong_shape",
    }
    rows = spark.createDataFrame([(c,) for c in cases], "content string")
    got = rows.select("content", landing.parse_check("content", F.lit("bars")).alias("reason")).collect()
    assert {r.content: r.reason for r in got} == cases


def _payments(spark, transactions):
    """A payment table with one page that holds made-up transactions."""
    folder = run_folder(spark, "payments")
    details = []
    for i, (event, ref, amount, balance) in enumerate(transactions):
        info = {"paypal_account_id": "acc", "transaction_id": f"T{i}", "transaction_event_code": event, "transaction_status": "S"}
        info |= {"transaction_initiation_date": f"2022-01-03T10:0{i}:00+0000", "transaction_updated_date": f"2022-01-03T10:0{i}:00+0000"}
        info |= {"paypal_reference_id": ref} if ref else {}
        info |= {"transaction_amount": {"currency_code": "EUR", "value": amount}} if amount else {}
        info |= {"ending_balance": {"currency_code": "EUR", "value": balance}} if balance else {}
        details.append({"transaction_info": info})
    rows = [(json.dumps({"account_number": "acc", "transaction_details": details}), "2022-01-04 00:00:00")]
    spark.createDataFrame(rows, SCHEMAS["payment_raw"]).write.parquet(table_path(folder, "payment_raw"))
    return folder


def test_a_refund_of_a_known_payment_without_amount_is_no_orphan(spark):
    folder = _payments(spark, [("T0006", None, None, None), ("T1107", "T0", "-5.00", None), ("T1107", "GONE", "-5.00", None)])
    got = {r.original_id: r.status for r in payments.refund_matching(spark, folder).collect()}
    assert got["GONE"] == "orphan" and got["T0"] != "orphan"


def test_balances_follow_over_transactions_that_report_none(spark):
    folder = _payments(spark, [("T0006", None, "10.00", "10.00"), ("T0006", None, "5.00", None), ("T0006", None, "1.00", "16.00"), ("T0006", None, "1.00", "20.00")])
    got = sorted((r.transaction_id, r.consistent) for r in payments.balance_continuity_check(spark, folder).collect())
    assert got == [("T2", True), ("T3", False)]
