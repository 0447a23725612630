"""Schemas for the raw extracts and the warehouse tables.

Columns that arrive dirty are declared as strings and parsed during cleaning. ``seq`` is a row's sequence number in
delivery order: it is unique within an extract and defines the ordering for "first" and "last".
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Columns = Mapping[str, str]


def columns(ddl: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into an ordered mapping from column name to type."""
    return dict(field.split() for field in ddl.split(","))


def to_ddl(declared: Columns) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in declared.items()
    )


def empty_table(spark: SparkSession, declared: Columns) -> DataFrame:
    """Create an empty DataFrame with the declared schema."""
    null_columns = [
        F.lit(None).cast(data_type).alias(name) for name, data_type in declared.items()
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_literal_df(
    spark: SparkSession, declared: Columns, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, as a local relation that needs no Spark tasks to read."""
    records = [dict(zip(declared, row, strict=True)) for row in rows]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records), to_ddl(declared))
        if rows
        else empty_table(spark, declared)
    )


# Metrics from the vendor's performance extract, with their types after cleaning.
SUPPLIED_METRICS = columns(
    """return_1yr_pct double, return_3yr_pct double, return_5yr_pct double, benchmark_3yr_pct double,
    alpha double, beta double, sharpe_ratio double, sortino_ratio double, std_dev_ann_pct double,
    max_drawdown_pct double, aum_crore double, expense_ratio_pct double, morningstar_rating int"""
)

# Investor attributes denormalized onto each transaction row.
INVESTOR_ATTRIBUTES = columns(
    """state string, city string, city_tier string, age_group string, gender string,
    annual_income_lakh double, kyc_status string"""
)

EXTRACT_SCHEMAS: dict[str, Columns] = {
    "fund_master": columns(
        """amfi_code string, fund_house string, scheme_name string, category string, sub_category string,
        plan string, launch_date string, benchmark string, expense_ratio_pct double, exit_load_pct double,
        min_sip_amount double, min_lumpsum_amount double, fund_manager string, risk_category string,
        sebi_category_code string, seq bigint"""
    ),
    "nav_history": columns("seq bigint, amfi_code string, date string, nav string"),
    "scheme_nav_files": columns(
        "seq bigint, file_name string, date string, nav string"
    ),
    "nav_payloads": columns("seq bigint, amfi_code string, payload string"),
    "investor_transactions": columns(
        """seq bigint, investor_id string, transaction_date string, amfi_code string, transaction_type string,
        amount_inr double, state string, city string, city_tier string, age_group string, gender string,
        annual_income_lakh double, payment_mode string, kyc_status string"""
    ),
    "scheme_performance": dict.fromkeys(
        [
            "amfi_code",
            "scheme_name",
            "fund_house",
            "category",
            "plan",
            *SUPPLIED_METRICS,
            "risk_grade",
        ],
        "string",
    ),
    "portfolio_holdings": columns(
        """seq bigint, amfi_code string, stock_symbol string, stock_name string, sector string, weight_pct double,
        market_value_cr double, current_price_inr double, portfolio_date date"""
    ),
    "aum_by_fund_house": columns(
        "date date, fund_house string, aum_lakh_crore double, aum_crore double, num_schemes int"
    ),
    "benchmark_indices": columns(
        "seq bigint, date date, index_name string, close_value double"
    ),
    "monthly_sip_inflows": columns(
        """month string, sip_inflow_crore double, active_sip_accounts_crore double, new_sip_accounts_lakh double,
        sip_aum_lakh_crore double, yoy_growth_pct double"""
    ),
    "category_inflows": columns(
        "month string, category string, net_inflow_crore double"
    ),
    "industry_folio_count": columns(
        """month string, total_folios_crore double, equity_folios_crore double, debt_folios_crore double,
        hybrid_folios_crore double, others_folios_crore double"""
    ),
}

WAREHOUSE_SCHEMAS: dict[str, Columns] = {
    "dim_fund": columns(
        """fund_id bigint, amfi_code string, scheme_name string, fund_house string, category string,
        sub_category string, plan string, launch_date date, benchmark string, risk_category string,
        fund_manager string, min_sip_amount double, min_lumpsum_amount double, exit_load_pct double,
        created_at timestamp"""
    ),
    "dim_date": columns(
        """date_id bigint, date date, year int, month int, day int, quarter int, week_of_year int,
        day_of_week string, is_weekend boolean"""
    ),
    "dim_investor": {
        "investor_id": "bigint",
        "investor_code": "string",
        **INVESTOR_ATTRIBUTES,
    },
    "dim_location": columns("location_id bigint, state string, region string"),
    "fact_nav": columns(
        "nav_id bigint, fund_id bigint, date_id bigint, nav double, created_at timestamp, date date, year int"
    ),
    "fact_transactions": columns(
        """seq bigint, transaction_id bigint, investor_id bigint, fund_id bigint, date_id bigint,
        transaction_type string, amount_inr double, payment_mode string, created_at timestamp, date date, year int"""
    ),
    "fact_performance": {
        "performance_id": "bigint",
        "fund_id": "bigint",
        **SUPPLIED_METRICS,
        "risk_grade": "string",
        "created_at": "timestamp",
    },
    "fact_aum": columns(
        "aum_id bigint, fund_house string, date_id bigint, aum_crore double, created_at timestamp"
    ),
}

# Maps alternative column names used by data providers to their canonical names.
COLUMN_ALIASES = {
    "sip_inflow_cr": "sip_inflow_crore",
    "net_inflow_cr": "net_inflow_crore",
}


def with_aliases(declared: Columns) -> dict[str, str]:
    """Return the declared schema with the aliases of its columns appended."""
    return {
        **declared,
        **{
            alias: declared[name]
            for alias, name in COLUMN_ALIASES.items()
            if name in declared
        },
    }


def resolve_aliases(df: DataFrame) -> DataFrame:
    """Coalesce alias columns into their canonical columns and drop the aliases."""
    for alias, name in COLUMN_ALIASES.items():
        if alias in df.columns:
            df = df.withColumn(
                name, F.coalesce(name, alias) if name in df.columns else F.col(alias)
            ).drop(alias)
    return df
