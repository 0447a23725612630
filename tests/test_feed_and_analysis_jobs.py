"""Tests for landing and upserting NAV feed payloads, and for analysis job outputs. All payloads are synthetic."""

import pytest

from fundloom.plans import analytics
from fundloom.plans.nav_feed import PriceStore, land_nav_payloads
from fundloom.schemas import EXTRACT_SCHEMAS
from fundloom.sources.nav_files import read_nav_files
from fundloom.sources.payloads import open_rejects_table
from tests.support import (
    read_csv_lines,
    day,
    extract,
    make_payload,
    prices,
    rows,
    get_sample_folder,
    save_extract,
)


def make_payloads_df(spark, *records):
    return extract(spark, "nav_payloads", "seq amfi_code payload", records)


def test_latest_valid_payload_lands_and_is_not_overwritten_by_invalid_payload(
    spark, tmp_path
):
    landing_dir = tmp_path / "files"
    rejects_path = f"{tmp_path}/rejects"
    fund_a_payloads = [
        (1, "A", make_payload((1, "1"))),
        (2, "A", make_payload((3, "1,234.50"), (4, "N.A."), (2, "0"))),
        (3, "A", make_payload() + " junk"),
    ]
    first_batch_df = make_payloads_df(
        spark,
        *fund_a_payloads,
        (4, "B", make_payload()),
        (5, "C", None),
        (6, None, make_payload()),
    )
    assert rows(land_nav_payloads(first_batch_df, str(landing_dir), rejects_path)) == [
        ("A", 3, 1, 2, "nav_history_A.csv", 3),
        ("B", 1, 0, 4, "nav_history_B.csv", 0),
        ("C", 1, 1, None, None, None),
    ]
    expected_a_lines = [
        "date,nav",
        "03-01-2024,1234.5",
        "04-01-2024,",
        "02-01-2024,0.0",
    ]
    assert (
        read_csv_lines(landing_dir / "file_name=nav_history_A.csv") == expected_a_lines
    )
    assert read_csv_lines(landing_dir / "file_name=nav_history_B.csv") == ["date,nav"]

    land_nav_payloads(
        make_payloads_df(
            spark, (3, "A", make_payload() + " junk"), (7, "B", make_payload((1, "5")))
        ),
        str(landing_dir),
        rejects_path,
    )
    landed_rows = rows(read_nav_files(spark, str(landing_dir)), "amfi_code", "nav")
    assert landed_rows == [("A", None), ("A", 0.0), ("A", 1234.5), ("B", 5.0)]
    reject_reasons = rows(
        open_rejects_table(spark, rejects_path).read(), "seq", "reason"
    )
    assert reject_reasons == [
        (3, "not_a_json_object"),
        (5, "empty_body"),
        (6, "missing_code"),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_is_order_independent_and_ignores_uncommitted_batch(
    spark, tmp_path, order
):
    batches = [
        make_payloads_df(
            spark,
            (-2, "A", make_payload((1, "99"), (2, "21"), (5, "50"))),
            (-1, "A", "{"),
        ),
        make_payloads_df(
            spark,
            (3, "A", make_payload((1, "10"), (3, "0"), (5, "51"), (5, "52"))),
            (4, "B", make_payload((1, "7"))),
        ),
    ]
    store = PriceStore(spark, str(tmp_path))
    store.start_from(prices(spark, A=[10.0, 20.0, 30.0]))
    store.upsert(make_payloads_df(spark, (9, "A", make_payload((1, "666")))))
    (tmp_path / "prices/green/batch=1/_SUCCESS").unlink()
    for batch_index in order:
        store.upsert(batches[batch_index])
    assert rows(store.read()) == [
        ("A", day(1), 10.0, "unchanged"),
        ("A", day(2), 21.0, "updated"),
        ("A", day(3), 30.0, "unchanged"),
        ("A", day(5), 51.0, "inserted"),
        ("B", day(1), 7.0, "inserted"),
    ]
    assert rows(store.rejects.read(), "seq") == [(-1,)]


def test_performance_job_overwrites_its_three_outputs(spark, tmp_path):
    (tmp_path / "fund_scorecard").mkdir()
    (tmp_path / "fund_scorecard/part-stale.csv").write_text("amfi_code\nstale\n")
    scorecard = analytics.run_performance(
        spark, get_sample_folder("sf0.01"), str(tmp_path)
    ).collect()
    ranked_rows = sorted(
        scorecard,
        key=lambda row: (row.fund_score is None, -(row.fund_score or 0), row.amfi_code),
    )
    codes = [row.amfi_code for row in ranked_rows]
    assert [
        line.split(",")[0] for line in read_csv_lines(tmp_path / "fund_scorecard")
    ] == ["amfi_code", *codes]
    assert len(read_csv_lines(tmp_path / "alpha_beta_report")) == len(codes) + 1
    charted_series = {
        line.split(",")[1]
        for line in read_csv_lines(tmp_path / "cumulative_returns")[1:]
    }
    assert charted_series == {*codes[:5], "NIFTY50", "NIFTY100"}


def test_empty_extracts_produce_empty_outputs_and_null_findings(spark, tmp_path):
    for name in EXTRACT_SCHEMAS:
        save_extract(tmp_path / f"in/{name}.parquet", name, "", [])
    findings = (
        analytics.run_insights(spark, f"{tmp_path}/in", f"{tmp_path}/insights")
        .first()
        .asDict()
    )
    assert {name: value for name, value in findings.items() if value is not None} == {
        "at_risk_pct": 0,
        "risk_level": "Low",
    }
    assert read_csv_lines(tmp_path / "insights/rolling_sharpe") == [
        "amfi_code,scheme_name,date,rolling_sharpe"
    ]
    assert (
        rows(
            analytics.run_charts(spark, f"{tmp_path}/in", f"{tmp_path}/charts"),
            "row_count",
        )
        == [(0,)] * 12
    )
    assert (
        rows(
            analytics.run_performance(
                spark, f"{tmp_path}/in", f"{tmp_path}/performance"
            )
        )
        == []
    )
