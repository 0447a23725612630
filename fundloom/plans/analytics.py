"""Analytics jobs: fund performance, risk and investor insights, and chart datasets.

Each job reads a directory of extracts, or a processed directory when ``reader`` is ``ProcessedInputs``.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators import (
    benchmarks,
    correlation,
    holdings,
    investors,
    market,
    performance,
    returns,
    risk,
)
from fundloom.operators.recommend import ADMITTED_GRADES, recommend_funds
from fundloom.operators.scorecard import best_first, fund_scorecard, fund_scores
from fundloom.operators.sizing import coalesce_if_small
from fundloom.plans.inputs import Inputs
from fundloom.schemas import create_literal_df
from fundloom.session import cached, materialize, run_concurrently, stored
from fundloom.sources.csv_files import write_csv
from fundloom.sources.data_sets import publish

NUM_CHARTED_FUNDS = 5


def write_report(report: DataFrame, path: str, *sort_cols: Column | str) -> DataFrame:
    """Materialize a report, write it as CSV sorted by ``sort_cols`` and return it for reuse."""
    sorted_report = materialize(report).orderBy(*sort_cols)
    write_csv(sorted_report, path)
    return sorted_report


def _compute_top_fund_returns(
    inputs: Inputs, end_date: datetime.date | None, scores: DataFrame
) -> DataFrame:
    """Compute cumulative returns for the top-scoring funds and the benchmark indexes.

    The few fund codes are collected first so that they filter the scan and only those funds' prices are cleaned again.
    """
    top_codes = [
        fund.amfi_code
        for fund in best_first(scores)
        .limit(NUM_CHARTED_FUNDS)
        .select("amfi_code")
        .collect()
    ]
    cumulative = benchmarks.cumulative_returns(
        inputs.returns, inputs.benchmarks, top_codes, F.lit(end_date).cast("date")
    )
    return cumulative.sortWithinPartitions("kind", "series", "date")


def top_fund_cumulative_returns(inputs: Inputs) -> DataFrame:
    """Score all funds and return the cumulative returns of the top funds and the benchmark indexes."""
    metrics, end_date = inputs.market_metrics()
    return _compute_top_fund_returns(
        inputs,
        end_date,
        fund_scores(performance.performance_table(metrics), inputs.master),
    )


def run_performance(
    spark: SparkSession, data_dir: str, out_dir: str, reader: type[Inputs] = Inputs
) -> DataFrame:
    """Write ``fund_scorecard``, ``alpha_beta_report`` and ``cumulative_returns`` as CSV. Returns the scorecard."""
    inputs = reader(spark, data_dir)
    metrics, end_date = inputs.market_metrics()
    scorecard = coalesce_if_small(
        stored(fund_scorecard(performance.performance_table(metrics), inputs.master))
    )
    outputs = {
        "fund_scorecard": lambda: best_first(scorecard),
        "alpha_beta_report": lambda: performance.alpha_beta_report(
            metrics, inputs.master
        ).orderBy("amfi_code"),
        "cumulative_returns": lambda: _compute_top_fund_returns(
            inputs, end_date, scorecard
        ),
    }
    run_concurrently(
        spark, lambda name: write_csv(outputs[name](), f"{out_dir}/{name}"), outputs
    )
    return best_first(scorecard)


def run_insights(
    spark: SparkSession, data_dir: str, out_dir: str, reader: type[Inputs] = Inputs
) -> DataFrame:
    """Run every risk and investor analysis on the same cleaned inputs and return one row of key findings.

    ``var_cvar_report`` and ``rolling_sharpe`` are written as CSV. A finding is null if its section produces no rows.
    """
    inputs = reader(spark, data_dir)
    prices = inputs.prices
    master = inputs.master
    supplied_metrics = inputs.performance

    def analyze_tail_risk() -> list[DataFrame]:
        report = risk.var_cvar_report(prices, master, supplied_metrics)
        report = write_report(
            report, f"{out_dir}/var_cvar_report", "var_95_pct", "amfi_code"
        )
        return [
            risk.riskiest_funds(report, k=1).select(
                F.col("amfi_code").alias("riskiest_fund")
            ),
            risk.var_summary(report)
            .where(F.col("scope") == "overall")
            .select("mean_var_95_pct", "mean_cvar_95_pct"),
        ]

    def analyze_rolling_sharpe() -> list[DataFrame]:
        series = risk.rolling_sharpe(prices, supplied_metrics, master)
        series = write_report(series, f"{out_dir}/rolling_sharpe", "amfi_code", "date")
        return [
            series.agg(
                F.min("date").alias("rolling_first_date"),
                F.max("date").alias("rolling_last_date"),
            )
        ]

    def analyze_cohorts() -> list[DataFrame]:
        highlights = investors.cohort_highlights(
            investors.cohort_summary(inputs.transactions, master)
        )
        return [highlights.select("largest_cohort_year", "most_active_cohort_year")]

    def analyze_continuity() -> list[DataFrame]:
        summary = investors.continuity_summary(
            investors.investment_continuity(inputs.transactions)
        )
        return [summary.select("at_risk_pct", "risk_level")]

    def analyze_concentration() -> list[DataFrame]:
        fund_hhi = materialize(
            holdings.concentration_hhi(inputs.holdings, master, supplied_metrics)
        )
        top_sector = holdings.top_sector_frequency(
            fund_hhi, k=1, category=holdings.EQUITY
        )
        return [
            holdings.concentration_summary(fund_hhi).select("sharpe_high_minus_low"),
            top_sector.select(F.col("sector").alias("dominant_equity_sector")),
        ]

    def build_recommendations() -> list[DataFrame]:
        by_appetite = (
            recommend_funds(supplied_metrics, k=1)
            .groupBy()
            .pivot("appetite", list(ADMITTED_GRADES))
        )
        return [
            by_appetite.agg(F.min("amfi_code")).toDF(
                *(f"top_pick_{name.lower()}" for name in ADMITTED_GRADES)
            )
        ]

    sections = [
        analyze_tail_risk,
        analyze_rolling_sharpe,
        analyze_cohorts,
        analyze_continuity,
        analyze_concentration,
        build_recommendations,
    ]
    with cached(prices):
        results = run_concurrently(
            spark, lambda section: _extract_findings(section()), sections
        )
    names, types, values = zip(
        *(finding for findings in results for finding in findings)
    )
    return create_literal_df(spark, dict(zip(names, types)), [values])


def _extract_findings(dfs: list[DataFrame]) -> list[tuple[str, str, object]]:
    """Return (name, type, value) for each column of each DataFrame's first row, with null values if it is empty."""
    first_rows = [df.first() or [None] * len(df.columns) for df in dfs]
    return [
        (*column, value)
        for df, row in zip(dfs, first_rows)
        for column, value in zip(df.dtypes, row)
    ]


def run_charts(
    spark: SparkSession, data_dir: str, out_dir: str, reader: type[Inputs] = Inputs
) -> DataFrame:
    """Write the dataset for each market, investor and holdings chart as Parquet. Returns the row counts."""
    inputs = reader(spark, data_dir)
    nav_trend = market.nav_trend(inputs.prices, inputs.master)
    house_aum = market.aum_by_house_year(inputs.raw("aum_by_fund_house"))
    charts = {
        "return_correlation": lambda: house_correlations(inputs),
        "sip_amount_by_age": lambda: investors.sip_amount_by_age(inputs.transactions),
        "nav_trend": lambda: nav_trend,
        "rolling_nav_mean": lambda: returns.rolling_nav_mean(nav_trend),
        "demographic_split": lambda: investors.demographic_split(inputs.transactions),
        "sip_by_state": lambda: investors.sip_by_state(inputs.transactions),
        "aum_by_house_year": lambda: house_aum,
        "top_fund_houses": lambda: market.top_fund_houses(house_aum),
        "sip_trend": lambda: market.sip_trend(inputs.raw("monthly_sip_inflows")),
        "category_inflow_matrix": lambda: market.category_inflow_matrix(
            inputs.raw("category_inflows")
        ),
        "folio_growth": lambda: market.folio_growth(inputs.raw("industry_folio_count")),
        "sector_allocation": lambda: holdings.sector_allocation(inputs.holdings),
    }
    with cached(inputs.prices):
        return publish(spark, charts, out_dir)


def house_correlations(inputs: Inputs) -> DataFrame:
    """Compute the return correlation matrix for each fund house over the charted period."""
    return correlation.return_correlation(
        market.nav_trend(inputs.prices, inputs.master, label="fund_house")
    )
