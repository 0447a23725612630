"""Tests for streaming jobs with late data and crashes. The stream is restarted for each synthetic input file."""

import pytest
from pyspark.errors import StreamingQueryException

from fundloom.cli import main
from fundloom.streaming.prices import DrawdownMonitor, LatestNavTracker
from fundloom.streaming.transactions import (
    MonthlyFundFlows,
    SipGapAlerts,
    TransactionLoader,
)
from tests.support import day, master, make_payload, rows, save_extract

TRANSACTION_COLUMNS = (
    "seq investor_id transaction_date amfi_code transaction_type amount_inr"
)


@pytest.fixture
def arrive(tmp_path, monkeypatch):
    """Return a function that writes one input file, runs the job to completion and returns its result rows.

    With ``crash``, the job first fails after writing the micro-batch output and is then restarted.
    """
    input_dir = tmp_path / "inbox"

    def write_and_process(job, fields, records, crash=False):
        save_extract(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            job.extract,
            fields,
            records,
        )
        if crash:
            original_store = job.store

            def store_then_fail(changes, batch_id):
                original_store(changes, batch_id)
                raise InterruptedError("simulated stop")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="simulated stop"
            ):
                patch.setattr(job, "store", store_then_fail)
                job.start(str(input_dir)).awaitTermination()
        job.start(str(input_dir)).awaitTermination()
        return rows(job.result())

    return write_and_process


def test_every_transaction_is_stored_exactly_once(spark, tmp_path, arrive):
    job = TransactionLoader(spark, f"{tmp_path}/job", master(spark, "A"))
    arrive(
        job,
        TRANSACTION_COLUMNS,
        [
            (1, "x", "02-01-2024", "A", " sip ", 5.0),
            (2, None, "never", "Z", "Switch", 0.0),
        ],
    )
    second_batch = [
        (3, None, "never", "Z", "sip", 0.0),
        (4, None, "never", "Z", "sip", 5.0),
        (5, None, "02-01-2024", "Z", "sip", 5.0),
        (6, "x", "02-01-2024", None, "sip", 5.0),
        (7, "x", "02-01-2024", "A", " sip ", 5.0),
    ]
    result = arrive(job, TRANSACTION_COLUMNS, second_batch, crash=True)
    reject_reasons = [
        "bad_type",
        "bad_amount",
        "bad_date",
        "missing_investor",
        "unknown_fund",
    ]
    loaded_values = ("loaded", day(2), "SIP", 5.0, "Pending")
    assert result == [
        (1, *loaded_values),
        *((seq, reason, *[None] * 4) for seq, reason in enumerate(reject_reasons, 2)),
        (7, *loaded_values),
    ]
    assert rows(job.quarantine.read(), "seq", "transaction_date", "transaction_type")[
        -1
    ] == (6, "02-01-2024", "sip")


def test_late_rows_are_aggregated_by_transaction_month(spark, tmp_path, arrive):
    job = MonthlyFundFlows(spark, f"{tmp_path}/job", master(spark, "A"))
    arrive(
        job,
        TRANSACTION_COLUMNS,
        [
            (1, "x", "2020-01-05", "A", "SIP", 10.0),
            (2, None, "2024-06-01", "A", "Lumpsum", 7.0),
        ],
    )
    late_rows = [
        (3, "y", "2020-01-31", "A", "Redemption", 12.5),
        (4, "y", "2020-01-31", "unlisted", "SIP", 1.0),
    ]
    assert arrive(job, TRANSACTION_COLUMNS, late_rows, crash=True) == [
        ("A", "2020-01", "House", 2, 10.0, 0.0, 12.5, -2.5),
        ("A", "2024-06", "House", 1, 0.0, 7.0, 0.0, 7.0),
    ]
    assert rows(job.flows.changes(1), "month") == [("2020-01",)]


def test_gap_alerts_are_raised_split_and_retracted(spark, tmp_path, arrive):
    job = SipGapAlerts(spark, f"{tmp_path}/job")

    def send_payments(*day_numbers, crash=False):
        return arrive(
            job,
            TRANSACTION_COLUMNS,
            [(n, "x", day(n).isoformat(), "A", "SIP", 1.0) for n in day_numbers],
            crash,
        )

    assert send_payments(1, 1, 30, 130, 160, crash=True) == []
    assert send_payments(160) == [("x", day(30), day(130), 100)]
    assert send_payments(70) == [
        ("x", day(30), day(70), 40),
        ("x", day(70), day(130), 60),
    ]
    assert send_payments(35, 100) == []


def test_latest_nav_uses_date_and_seq_not_arrival_order(spark, tmp_path, arrive):
    job = LatestNavTracker(spark, f"{tmp_path}/job")
    fields = "seq amfi_code payload"
    assert arrive(job, fields, [(5, "A", make_payload((8, "133.1"), (8, "1")))]) == [
        ("A", day(8), 133.1, None, None, None)
    ]
    late_rows = [
        (2, "A", make_payload((8, "2"), (5, "99"), (4, "3"))),
        (3, "A", "<html>"),
        (4, "B", make_payload((1, "0"))),
    ]
    arrive(job, fields, late_rows, crash=True)
    assert arrive(job, fields, [(6, "A", make_payload((5, "100")))]) == [
        ("A", day(8), 133.1, day(5), 100.0, 0.1)
    ]
    assert rows(job.rejects.read(), "seq") == [(3,)]


def test_nav_restatement_can_lower_earlier_peak(spark, tmp_path, arrive):
    job = DrawdownMonitor(spark, f"{tmp_path}/job")

    def send_prices(*records, crash=False):
        return arrive(
            job,
            "seq amfi_code date nav",
            [(seq, "A", day(n).isoformat(), nav) for seq, n, nav in records],
            crash,
        )

    assert send_prices((1, 1, "16"), (2, 2, "16"), (5, 3, "20"), (6, 4, "8")) == [
        ("A", day(4), 8.0, day(3), 20.0, -60.0)
    ]
    assert send_prices((3, 3, "99"), (7, 4, "0"), (8, 5, "N.A.")) == [
        ("A", day(4), 8.0, day(3), 20.0, -60.0)
    ]
    assert send_prices((9, 3, "10"), crash=True) == [
        ("A", day(4), 8.0, day(2), 16.0, -50.0)
    ]
    assert send_prices((10, 4, "16")) == [("A", day(4), 16.0, day(4), 16.0, 0.0)]


def test_cli_streams_csv_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/monday.csv").write_text(
        'seq,amfi_code,date,nav\n1,A,01-01-2024,"1,000"\n2,A,2024-01-02,750\n'
    )
    main(
        [
            "stream",
            "drawdowns",
            f"{tmp_path}/inbox",
            f"{tmp_path}/job",
            "--file-format",
            "csv",
        ]
    )
    assert rows(DrawdownMonitor(spark, f"{tmp_path}/job").result()) == [
        ("A", day(2), 750.0, day(1), 1000.0, -25.0)
    ]
