"""Tests for cleaning and data quality audits against row-by-row reference implementations. Dirty data is synthetic."""

import math
import random
from collections import Counter

import pytest

from fundloom.operators import cleaning, quality
from fundloom.operators.sizing import may_overload_task
from tests.support import day, extract, make_df, master, get_physical_plan, rows

PRICE_TEXTS = {
    "10": 10.0,
    " 1,000.5 ": 1000.5,
    "12.25": 12.25,
    "0": 0.0,
    "-3": -3.0,
    "N.A.": None,
    "NaN": None,
    None: None,
}


def make_raw_nav_df(spark, records):
    return extract(spark, "nav_history", "amfi_code date nav", records)


def generate_nav_rows(seed, count):
    """Generate (seq, fund, date or None, price text) rows with many duplicate keys, in an order unrelated to seq."""
    rng = random.Random(seed)
    funds = [None, *"AAAAAA", *map(str, range(25))]
    dates = [None, *map(day, range(1, 9))]
    return [
        (seq, rng.choice(funds), rng.choice(dates), rng.choice(list(PRICE_TEXTS)))
        for seq in rng.sample(range(-500, 500), count)
    ]


def make_nav_extract(spark, records):
    formatted_records = [
        (
            seq,
            fund,
            d.strftime("%d-%m-%Y" if seq % 2 else "%Y-%m-%d") if d else "31-04-2024",
            nav,
        )
        for seq, fund, d, nav in records
    ]
    return extract(spark, "nav_history", "seq amfi_code date nav", formatted_records)


def to_keyed_price_rows(records, source):
    return [
        (fund, d, source, seq, PRICE_TEXTS[nav])
        for seq, fund, d, nav in records
        if fund and d
    ]


def reference_forward_fill(keyed_rows):
    """Forward-fill NAVs row by row and yield each row with the audit rule that applies to it."""
    last_nav, seen_keys = {}, set()
    for fund, d, source, _, nav in sorted(keyed_rows, key=lambda row: row[:4]):
        nav = last_nav[fund] = last_nav.get(fund) if nav is None else nav
        is_duplicate = (fund, d) in seen_keys
        seen_keys.add((fund, d))
        rule = (
            "unfilled"
            if nav is None
            else "duplicate" if is_duplicate else "kept" if nav > 0 else "non_positive"
        )
        yield rule, fund, d, nav, source


def test_forward_fill_runs_before_positive_nav_filter(spark):
    raw_navs = [None, "1,000.5", "N.A.", "0", None, "12"]
    cleaned_df = cleaning.clean_nav(
        make_raw_nav_df(
            spark, [("A", day(n).isoformat(), nav) for n, nav in enumerate(raw_navs, 1)]
        )
    )
    assert rows(cleaned_df, "date", "nav") == [
        (day(2), 1000.5),
        (day(3), 1000.5),
        (day(6), 12.0),
    ]


def test_clean_nav_matches_reference_and_is_idempotent(spark, spans_splits):
    records = generate_nav_rows(1, 500)
    assert may_overload_task(make_nav_extract(spark, records)) == spans_splits
    cleaned_df = cleaning.clean_nav(make_nav_extract(spark, records))
    expected = [
        row[1:4]
        for row in reference_forward_fill(to_keyed_price_rows(records, 0))
        if row[0] == "kept"
    ]
    assert rows(cleaned_df) == expected
    assert rows(cleaning.clean_nav(cleaned_df.selectExpr("0L AS seq", "*"))) == expected


def test_combine_nav_sources_matches_two_pass_cleaning(spark, spans_splits):
    history_rows = generate_nav_rows(2, 400)
    file_rows = generate_nav_rows(3, 150)
    main_rows = [
        (fund, d, 1, 0, nav)
        for rule, fund, d, nav, _ in reference_forward_fill(
            to_keyed_price_rows(history_rows, 1)
        )
        if rule == "kept"
    ]
    expected = [
        (*row[1:4], ("scheme_file", "main")[row[4]])
        for row in reference_forward_fill(to_keyed_price_rows(file_rows, 0) + main_rows)
        if row[0] == "kept"
    ]
    assert (
        rows(
            cleaning.combine_nav_sources(
                make_nav_extract(spark, file_rows),
                make_nav_extract(spark, history_rows),
            )
        )
        == expected
    )


def test_skewed_fund_is_preaggregated_to_one_row_per_day(spark, many_splits):
    skewed_df = spark.range(24_000).selectExpr(
        "id AS seq",
        "'A' AS amfi_code",
        "concat('2024-01-0', id % 5 + 1) AS date",
        "string(id + 1) AS nav",
    )
    assert "Exchange" not in get_physical_plan(
        cleaning._union_nav_sources(main=skewed_df)
    )
    assert (
        cleaning._aggregate_daily_prices(
            cleaning._union_nav_sources(main=skewed_df), main=skewed_df.seq >= 0
        ).count()
        == 5
    )
    assert rows(cleaning.clean_nav(skewed_df), "nav") == [
        (1.0,),
        (2.0,),
        (3.0,),
        (4.0,),
        (5.0,),
    ]


def test_nav_audit_accounts_for_every_input_row(spark):
    records = generate_nav_rows(4, 500)
    expected = Counter(
        row[0] for row in reference_forward_fill(to_keyed_price_rows(records, 0))
    )
    expected.update(
        "bad_date" if d is None else "missing_code"
        for _, fund, d, _ in records
        if not (fund and d)
    )
    assert dict(rows(quality.nav_audit(make_nav_extract(spark, records)))) == expected
    assert len(expected) == 6 and expected.total() == 500


def test_dedupe_nav_keep_last_flags_restatements(spark):
    records = [
        ("A", "2024-01-01", "10"),
        ("A", "01-01-2024", "11"),
        ("A", "2024-01-01", "0"),
        ("B", "2024-01-01", "5"),
    ]
    deduped_df = cleaning.dedupe_nav_keep_last(
        make_raw_nav_df(spark, records + [("B", "2024-01-01", "5.00")])
    )
    assert rows(deduped_df) == [
        ("A", day(1), 11.0, 10.0, 2, True),
        ("B", day(1), 5.0, 5.0, 2, False),
    ]


def test_dedupe_keeps_first_or_last_row_and_preserves_nulls(spark):
    df = make_df(
        spark,
        "key string, seq int, value double",
        [("a", 2, 11.0), ("a", 1, None), (None, 3, 1.0)],
    )
    assert rows(cleaning.dedupe(df, ["key"])) == [(None, 3, 1.0), ("a", 1, None)]
    assert rows(cleaning.dedupe(df, ["key"], keep="last")) == [
        (None, 3, 1.0),
        ("a", 2, 11.0),
    ]
    with pytest.raises(ValueError):
        cleaning.dedupe(df, ["key"], keep="any")


def test_normalize_enum_drops_or_defaults_invalid_values(spark):
    df = make_df(spark, "status string", [(" Open ",), ("open",), (None,)])
    assert rows(cleaning.normalize_enum(df, "status", ["Open"])) == [("Open",)]
    assert (
        rows(cleaning.normalize_enum(df, "status", ["Open"], ignore_case=True))
        == [("Open",)] * 2
    )
    assert rows(cleaning.normalize_enum(df, "status", ["Open"], default="Shut")) == [
        ("Open",),
        ("Shut",),
        ("Shut",),
    ]


def test_parse_dates_drops_or_keeps_unparseable_rows(spark):
    df = make_df(spark, "date string", [("02-01-2024",), ("never",)])
    assert rows(cleaning.parse_dates(df, "date")) == [(day(2),)]
    assert rows(cleaning.parse_dates(df, "date", drop=False)) == [(None,), (day(2),)]


def test_transactions_are_standardised_and_audited(spark):
    records = [
        ("SIP", 1.0, "2024-01-01", " Verified "),
        (" sip ", 2.0, "02-01-2024", "verified"),
        ("LUMPSUM", 3.0, "2024-01-03", None),
        ("Switch", -1.0, "never", "Verified"),
        (None, 1.0, "2024-01-01", "Verified"),
        *[
            ("SIP", amount, "never", "Verified")
            for amount in (0.0, None, math.nan, math.inf)
        ],
        ("Redemption", 1.0, "2024-02-30", "Verified"),
    ]
    raw_df = extract(
        spark,
        "investor_transactions",
        "transaction_type amount_inr transaction_date kyc_status",
        records,
    )
    cleaned_df = cleaning.clean_transactions(raw_df)
    assert rows(
        cleaned_df, "seq", "transaction_type", "transaction_date", "kyc_status"
    ) == [
        (1, "SIP", day(1), "Verified"),
        (2, "SIP", day(2), "Pending"),
        (3, "Lumpsum", day(3), "Pending"),
    ]
    assert rows(cleaning.clean_transactions(cleaned_df)) == rows(cleaned_df)
    audit_counts = dict(rows(quality.transaction_audit(raw_df)))
    assert audit_counts == {
        "bad_type": 2,
        "bad_amount": 4,
        "bad_date": 1,
        "kyc_repaired": 2,
        "kept": 1,
    }


def test_values_at_anomaly_thresholds_are_not_flagged(spark):
    records = [
        ("100", "0.1", "4"),
        ("100.1", "2.5", "3.5"),
        ("-100.5", "2.51", "4.0"),
        ("12%", None, None),
    ]
    raw_df = extract(
        spark,
        "scheme_performance",
        "return_1yr_pct expense_ratio_pct morningstar_rating",
        records,
    )
    performance_df = cleaning.clean_performance(raw_df)
    assert rows(performance_df, "morningstar_rating") == [(None,), (None,), (4,), (4,)]
    assert rows(quality.performance_anomalies(performance_df))[:4] == [
        ("expense_ratio_pct", "out_of_range", 1, 0.1, 2.51),
        ("return_1yr_pct", "extreme", 2, -100.5, 100.1),
        ("return_1yr_pct", "missing", 1, -100.5, 100.1),
        ("return_3yr_pct", "extreme", 0, None, None),
    ]


def test_profile_table_distinguishes_rows_by_null_position(spark):
    records = [
        ("x", None, 1.0),
        (None, "x", 1.0),
        ("x", None, 1.0),
        ("", "", math.nan),
        ("", "", None),
        ("ab", "c", -math.inf),
        ("a", "bc", -math.inf),
    ]
    df = make_df(spark, "a string, b string, c double", records)
    assert rows(quality.profile_table(df)) == [
        ("a", "string", 7, 1, 0, 1),
        ("b", "string", 7, 2, 0, 1),
        ("c", "double", 7, 2, 2, 1),
    ]
    assert rows(quality.profile_table(df.limit(0)))[2] == ("c", "double", 0, 0, 0, 0)


def test_profile_table_handles_wide_schema(spark):
    wide_df = make_df(
        spark,
        ", ".join(f"c{n:02d} double" for n in range(40)),
        [[1.0] * 38 + [math.inf, None]],
    )
    assert rows(
        quality.profile_table(wide_df), "column_name", "null_count", "infinite_count"
    )[-3:] == [
        ("c37", 0, 0),
        ("c38", 0, 1),
        ("c39", 1, 0),
    ]


def test_constraint_violations_count_extra_duplicates_and_ignore_null_keys(spark):
    records = [("A", day(1), 1.0)] * 3 + [
        ("Z", day(1), 0.0),
        (None, day(1), 1.0),
        (None, day(1), None),
    ]
    df = make_df(spark, "amfi_code string, date date, nav double", records)
    violations_df = quality.constraint_violations(
        df, quality.EXTRACT_CONSTRAINTS["nav_history"], master(spark, "A", "A")
    )
    assert dict(rows(violations_df)) == {
        "not_null": 2,
        "unique": 2,
        "positive": 1,
        "fund_key": 1,
    }
