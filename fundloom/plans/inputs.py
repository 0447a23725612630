"""Raw and cleaned input DataFrames for jobs and queries, read from a directory of extracts."""

import datetime
from collections.abc import Callable, Iterator, Mapping
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators import cleaning
from fundloom.operators.common import filter_identified_transactions
from fundloom.operators.joins import lookup_join
from fundloom.operators.performance import MarketMetrics, market_metrics
from fundloom.operators.reports import DERIVED_VIEWS, FUND_JOINED_VIEWS
from fundloom.operators.returns import daily_returns
from fundloom.operators.sizing import repartition_by_input_size
from fundloom.operators.star_schema import get_first_investor_records
from fundloom.schemas import (
    EXTRACT_SCHEMAS,
    SUPPLIED_METRICS,
    Columns,
    columns,
    empty_table,
)
from fundloom.sources import paths
from fundloom.sources.csv_files import read_csv
from fundloom.sources.extracts import read_table
from fundloom.sources.nav_files import with_fund_codes


class Inputs:
    """Lazily built DataFrames over the extracts in ``data_dir``. Unused extracts do not need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    def raw(self, name: str) -> DataFrame:
        """Read the named extract without cleaning it."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def master(self) -> DataFrame:
        """The fund master table."""
        return self.raw("fund_master")

    @cached_property
    def holdings(self) -> DataFrame:
        """The funds' reported portfolio holdings."""
        return self.raw("portfolio_holdings")

    @cached_property
    def benchmarks(self) -> DataFrame:
        """The raw closing values of the benchmark indices."""
        return self.raw("benchmark_indices")

    @cached_property
    def prices(self) -> DataFrame:
        """The cleaned main NAV history used by the analytics."""
        return cleaning.clean_nav(self.raw("nav_history"))

    def counted_prices(self) -> DataFrame:
        """Return ``prices`` after an eager skew check on per-fund row counts, which usually avoids a shuffle."""
        nav_history = self.raw("nav_history")
        return cleaning.clean_nav(
            nav_history, cleaning.is_free_of_fund_skew(nav_history)
        )

    @cached_property
    def combined_prices(self) -> DataFrame:
        """The main NAV history merged with the per-scheme files, as stored in the warehouse."""
        return cleaning.combine_nav_sources(
            with_fund_codes(self.raw("scheme_nav_files")), self.raw("nav_history")
        )

    @cached_property
    def returns(self) -> DataFrame:
        """``prices`` with daily returns added."""
        return daily_returns(self.prices)

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned transactions."""
        return cleaning.clean_transactions(self.raw("investor_transactions"))

    @cached_property
    def performance(self) -> DataFrame:
        """The cleaned scheme performance data."""
        return cleaning.clean_performance(self.raw("scheme_performance"))

    def market_metrics(self) -> MarketMetrics:
        """Compute and materialize return and risk metrics for every fund."""
        return market_metrics(self.prices, self.benchmarks, self._expected_end())

    def _expected_end(self) -> datetime.date | None:
        return cleaning.get_latest_raw_nav_date(self.raw("nav_history"))

    def reporting_views(self) -> Mapping[str, DataFrame]:
        """Return lazily built reporting views that read directly from the extracts and use natural keys."""
        base_views = _LazyMapping(
            funds=self._funds, transactions=self._identified_transactions
        )
        return _LazyMapping(
            funds=self._funds,
            fund_metrics=lambda: self.performance.withColumnRenamed(
                "amfi_code", "fund_key"
            ),
            prices=lambda: self.combined_prices.withColumnRenamed(
                "amfi_code", "fund_key"
            ),
            investors=lambda: get_first_investor_records(
                self.transactions, ["state", "kyc_status"]
            ),
            transactions=self._listed_transactions,
            **{
                view: partial(DERIVED_VIEWS[view], base_views)
                for view in FUND_JOINED_VIEWS
            },
        )

    def _funds(self) -> DataFrame:
        return self.master.withColumns(
            {"fund_key": F.col("amfi_code"), "listing_order": F.col("seq")}
        )

    def _identified_transactions(self) -> DataFrame:
        df = filter_identified_transactions(self.transactions).withColumnsRenamed(
            {"amfi_code": "fund_key", "transaction_date": "date"}
        )
        return df.select(
            "seq", "investor_id", "fund_key", "date", "transaction_type", "amount_inr"
        )

    def _listed_transactions(self) -> DataFrame:
        df = self._identified_transactions()
        return lookup_join(
            df, self._funds().select("fund_key"), "fund_key", "seq"
        ).select(*df.columns)


class ProcessedInputs(Inputs):
    """Inputs from a processed directory. Cleaned datasets are read as is, and ``prices`` is the merged NAV history."""

    @cached_property
    def prices(self) -> DataFrame:
        """``combined_prices`` repartitioned by fund so that downstream analyses share a single shuffle."""
        return repartition_by_input_size(self.combined_prices, "amfi_code")

    def counted_prices(self) -> DataFrame:
        """Return ``prices`` unchanged, since it is already cleaned."""
        return self.prices

    @cached_property
    def combined_prices(self) -> DataFrame:
        """The main NAV history merged with the per-scheme files."""
        return self._cleaned(
            "nav_history", columns("amfi_code string, date date, nav double")
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned transactions."""
        return self._cleaned(
            "investor_transactions",
            {**EXTRACT_SCHEMAS["investor_transactions"], "transaction_date": "date"},
        )

    @cached_property
    def performance(self) -> DataFrame:
        """The cleaned scheme performance data."""
        return self._cleaned(
            "scheme_performance",
            {**EXTRACT_SCHEMAS["scheme_performance"], **SUPPLIED_METRICS},
        )

    def _expected_end(self) -> datetime.date | None:
        return self.combined_prices.agg(F.max("date")).first()[0]

    def _cleaned(self, name: str, schema: Columns) -> DataFrame:
        """Read a cleaned dataset. A missing dataset is treated as empty, as it is in the warehouse."""
        path = f"{self.folder}/{name}.csv"
        if not paths.exists(self.spark, path):
            return empty_table(self.spark, schema)
        return read_csv(self.spark, path, schema).select(*schema)


class _LazyMapping(Mapping):
    def __init__(self, **builders: Callable[[], DataFrame]):
        self.builders = {name: cache(builder) for name, builder in builders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self.builders[name]()

    def __contains__(self, name: object) -> bool:
        return name in self.builders

    def __iter__(self) -> Iterator[str]:
        return iter(self.builders)

    def __len__(self) -> int:
        return len(self.builders)
