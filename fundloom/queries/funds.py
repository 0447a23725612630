"""Queries for fund returns, performance, risk and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.models import forecast
from fundloom.operators import (
    accounting,
    attribution,
    backtest,
    benchmarks,
    correlation,
    market,
    performance,
    price_alerts,
    recommend,
    returns,
    risk,
    track_record,
)
from fundloom.plans import analytics
from fundloom.plans.inputs import Inputs
from fundloom.session import new_scratch_path


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return per calendar day between consecutive NAVs."""
    return Inputs(spark, data_dir).returns


def aligned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple returns for all funds, aligned to a common calendar."""
    return returns.aligned_returns(Inputs(spark, data_dir).prices)


def nav_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest NAV as of each month end."""
    return returns.month_end_navs(Inputs(spark, data_dir).prices)


def nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2022 to 2026 NAV series, with fund names, for every fund in the fund master."""
    inputs = Inputs(spark, data_dir)
    return market.nav_trend(inputs.prices, inputs.master)


def rolling_nav_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``nav_trend`` with a 30-observation moving average of each fund's NAV."""
    return returns.rolling_nav_mean(nav_trend(spark, data_dir))


def align_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fund's daily returns to each benchmark's returns over the same dates."""
    inputs = Inputs(spark, data_dir)
    return benchmarks.align_benchmark(inputs.returns, inputs.benchmarks)


def tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualized tracking error against each benchmark."""
    inputs = Inputs(spark, data_dir)
    return benchmarks.tracking_error(inputs.returns, inputs.benchmarks)


def capture_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's upside and downside capture ratios against each benchmark."""
    inputs = Inputs(spark, data_dir)
    return benchmarks.capture_ratios(inputs.returns, inputs.benchmarks)


def cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's compound annual growth rate over one, three and five years."""
    return performance.cagr(Inputs(spark, data_dir).prices)


def sharpe_sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualized Sharpe and Sortino ratios."""
    return performance.sharpe_sortino(Inputs(spark, data_dir).returns)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown and its dates."""
    return performance.max_drawdown(Inputs(spark, data_dir).prices)


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each fund's returns on the market index. Results are unrounded and include daily and annual alpha."""
    inputs = Inputs(spark, data_dir)
    return performance.alpha_beta(inputs.returns, inputs.benchmarks)


def alpha_beta_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV report of each fund's name, alpha, beta and statistical significance, and return it."""
    report = performance.alpha_beta_report(
        alpha_beta(spark, data_dir), Inputs(spark, data_dir).master
    )
    out_dir = out_dir or new_scratch_path(spark, "performance")
    return analytics.write_report(report, f"{out_dir}/alpha_beta_report", "amfi_code")


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all computed return and risk metrics in one wide table."""
    return performance.performance_table(Inputs(spark, data_dir).market_metrics().funds)


def fund_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the performance job and return its weighted, ranked scorecard of all funds."""
    return analytics.run_performance(
        spark, data_dir, out_dir or new_scratch_path(spark, "performance")
    )


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-year cumulative returns for the five top-scoring funds and the benchmarks."""
    return analytics.top_fund_cumulative_returns(Inputs(spark, data_dir))


def _tail_risk(inputs: Inputs) -> DataFrame:
    return risk.var_cvar_report(inputs.prices, inputs.master, inputs.performance)


def var_cvar_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each fund's 95% value at risk (VaR) and expected shortfall, and write them to CSV, riskiest first."""
    path = f"{out_dir or new_scratch_path(spark, 'risk')}/var_cvar_report"
    return analytics.write_report(
        _tail_risk(Inputs(spark, data_dir)), path, "var_95_pct", "amfi_code"
    )


def var_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and worst VaR per risk grade and overall."""
    inputs = Inputs(spark, data_dir)
    return risk.var_summary(risk.graded_value_at_risk(inputs.prices, inputs.master))


def riskiest_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five funds with the most negative VaR."""
    return risk.riskiest_funds(_tail_risk(Inputs(spark, data_dir)))


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-observation rolling Sharpe ratio for the five largest funds."""
    inputs = Inputs(spark, data_dir)
    return risk.rolling_sharpe(inputs.prices, inputs.performance, inputs.master)


def rolling_sharpe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest 252 ``rolling_sharpe`` values for each fund."""
    return risk.rolling_sharpe_summary(rolling_sharpe(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation matrix of the funds within each fund house."""
    return analytics.house_correlations(Inputs(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's five most correlated peers across the whole market."""
    return correlation.correlated_peers(Inputs(spark, data_dir).prices)


def fund_performance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's predicted and actual mean return and volatility over the last 90 days."""
    return forecast.fund_performance_forecast(Inputs(spark, data_dir).returns)


def recommend_funds(
    spark: SparkSession, data_dir: str, appetite: str | None = None, picks: int = 3
) -> DataFrame:
    """Return the top funds by vendor-supplied Sharpe ratio for the given risk appetite, or for each if omitted."""
    return recommend.recommend_funds(
        Inputs(spark, data_dir).performance, appetite, picks
    )


def recommendation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk appetite's top fund and the mean Sharpe ratio and volatility of its recommendations."""
    return recommend.recommendation_profiles(recommend_funds(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every drawdown episode per fund, with its depth and days to recovery."""
    return track_record.drawdown_episodes(Inputs(spark, data_dir).prices)


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each fund's one- and three-year rolling returns over all start dates."""
    return track_record.rolling_returns(Inputs(spark, data_dir).prices)


def sip_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current value of a monthly systematic investment plan (SIP) in each fund with an equal lump sum."""
    return track_record.sip_backtest(Inputs(spark, data_dir).prices)


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each fund's losses exceeded the VaR estimated from the preceding year."""
    return track_record.var_backtest(Inputs(spark, data_dir).prices)


def fund_asset_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's month-end value and split its change into purchases, redemptions and market movement."""
    inputs = Inputs(spark, data_dir)
    return accounting.fund_asset_rollforward(inputs.transactions, inputs.prices)


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard as of each past quarter end, with next-quarter returns per fund and per quintile."""
    inputs = Inputs(spark, data_dir)
    return backtest.scorecard_backtest(
        performance.materialize_daily_features(inputs.prices, inputs.benchmarks),
        inputs.master,
    )


def nav_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jumps, stale prices, gaps and stopped feeds in the cleaned NAV history."""
    return price_alerts.price_alerts(Inputs(spark, data_dir).returns)


def fund_style_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sub-category weights that best fit each fund's returns, alongside its declared sub-category."""
    inputs = Inputs(spark, data_dir)
    return attribution.style_analysis(inputs.prices, inputs.master)
