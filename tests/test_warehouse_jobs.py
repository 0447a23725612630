"""Tests for ingestion, full and incremental loads, and exports, with reruns and failures. Input files are synthetic."""

import math
import re
from datetime import date

import pytest
from fundloom.operators import star_schema
from fundloom.plans import etl, incremental
from fundloom.plans.inputs import Inputs
from fundloom.session import run_concurrently
from tests.support import read_csv_lines, extract, make_df, master, rows

RAW_FILES = {
    "01_fund_master.csv": """amfi_code,fund_house,scheme_name,category,launch_date
20,North,"Alpha, ""Growth"" Plan",Equity,14-02-2006
10,South,Beta,Debt,never
""",
    "02_nav_history.csv": """amfi_code,date,nav
20,2024-01-01,10
20,2024-01-01,99
20,2024-01-02,13
20,2024-01-03,9.0002
20,2024-01-04,12
99,2024-01-06,5
""",
    "nav_history_20.csv": "date,nav\n02-01-2024,14\n",
    "nav_history_20.csv.bak": "date,nav\n03-01-2024,77\n",
    "07_scheme_performance.csv": """amfi_code,return_3yr_pct,aum_crore,expense_ratio_pct
10,5,70,2.5
20,5,,0.09
99,9,99,1
""",
    "08_investor_transactions.csv": """\
investor_id,transaction_date,amfi_code,transaction_type,amount_inr,state,kyc_status
x,2024-01-02,20,sip,150,Goa,Verified
x,2022-01-03,20,SIP,100,Assam,Rejected
x,2021-01-04,10,Lumpsum,0.015,Assam,Rejected
y,2024-01-02,99,SIP,5,Goa,unknown
,2024-01-02,20,SIP,5,Goa,Verified
z,2024-01-02,20,Switch,5,Goa,Verified
""",
    "branch notes [v2].csv": "branch,note\n007, kept as it is \n007, kept as it is \n",
}

EXPECTED_ROW_COUNTS = {
    "dim_fund": 2,
    "dim_date": 7,
    "dim_investor": 2,
    "dim_location": 0,
    "fact_nav": 4,
    "fact_transactions": 3,
    "fact_performance": 2,
    "fact_aum": 0,
}


def write_raw_files(path, files=RAW_FILES):
    path.mkdir()
    for name, text in files.items():
        (path / name).write_text(text)
    return str(path)


def collect_warehouse_tables(warehouse):
    tables = warehouse.tables()
    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark, lambda df: rows(df.drop("created_at")), tables.values()
            ),
        )
    )


def stop(*_, **__):
    raise InterruptedError


def test_passthrough_datasets_preserve_unparseable_values(spark, tmp_path):
    csv_text = 'date,fund_house,aum_lakh_crore,aum_crore,num_schemes\n31-03-2024,H,1.5,"1,50,000",12.0\n'
    raw_dir = write_raw_files(tmp_path / "raw", {"03_aum_by_fund_house.csv": csv_text})
    etl.ingest_directory(spark, raw_dir, f"{tmp_path}/processed")
    assert (
        read_csv_lines(tmp_path / "processed/aum_by_fund_house.csv")
        == csv_text.splitlines()
    )
    assert rows(Inputs(spark, raw_dir).raw("aum_by_fund_house")) == [
        (date(2024, 3, 31), "H", 1.5, None, 12)
    ]


def test_dim_date_calendar_attributes(spark):
    dates_df = make_df(spark, "date date", [(date(2024, 12, 30),), (date(2024, 1, 6),)])
    assert rows(star_schema.dim_date(dates_df)) == [
        (1, date(2024, 1, 6), 2024, 1, 6, 1, 1, "Saturday", True),
        (2, date(2024, 12, 30), 2024, 12, 30, 4, 1, "Monday", False),
    ]


ALPHA_SCHEME_NAME = 'Alpha, "Growth" Plan'


def make_transactions_df(spark, *records):
    fields = "seq investor_id transaction_date amfi_code state"
    return extract(
        spark,
        "investor_transactions",
        fields,
        records,
        transaction_type="SIP",
        amount_inr=10.0,
    )
