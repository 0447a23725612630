"""Incrementally load a batch of transactions into the warehouse without a full rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators import star_schema
from fundloom.operators.cleaning import clean_transactions
from fundloom.operators.joins import semi_join
from fundloom.operators.reports import warehouse_views
from fundloom.plans.etl import (
    CleanedDataset,
    LoadError,
    enforce_constraints,
    observed_dates,
    materialize_cleaned,
)
from fundloom.session import materialize, scratch_scope
from fundloom.sources.warehouse import Warehouse


def merge_batch(
    warehouse: Warehouse,
    batch_name: str,
    raw_transactions: DataFrame,
    fund_master: DataFrame,
) -> bool:
    """Atomically append a batch's new funds, dates, investors and facts. Existing rows and keys never change.

    Returns False without writing if ``batch_name`` is already in the delivery log. Rows resent under another batch
    name are identified by ``seq`` and skipped. Raises ``LoadError`` if a ``seq`` is missing or reused for a different
    fact. An interrupted load leaves none of the batch visible and should be rerun.
    """
    if not warehouse.deliveries().where(F.col("delivery") == batch_name).isEmpty():
        return False
    with scratch_scope(warehouse.spark):
        cleaned = materialize_cleaned(
            {
                "fund_master": fund_master,
                "investor_transactions": clean_transactions(raw_transactions),
            }
        )
        enforce_constraints(cleaned)
        warehouse.commit(_stage_batch(warehouse, cleaned), batch_name)
    return True


def _stage_batch(warehouse: Warehouse, cleaned: Mapping[str, CleanedDataset]) -> int:
    """Stage the batch's new dimension and fact rows as an uncommitted load and return the load ID."""
    existing_tables = warehouse.tables()
    load_id = warehouse.next_load()
    fund_master = cleaned["fund_master"].rows
    transactions = cleaned["investor_transactions"].rows
    existing_codes = existing_tables["dim_investor"].select(
        F.col("investor_code").alias("investor_id")
    )
    new_investors = star_schema.get_first_investor_records(transactions).join(
        existing_codes, "investor_id", "left_anti"
    )
    new_dims = {
        "dim_fund": star_schema.dim_fund(
            fund_master.join(existing_tables["dim_fund"], "amfi_code", "left_anti")
        ),
        "dim_date": star_schema.dim_date(
            observed_dates(cleaned).join(
                existing_tables["dim_date"], "date", "left_anti"
            )
        ),
        "dim_investor": star_schema.assign_investor_keys(new_investors),
    }
    keyed_dims = {
        table: star_schema.offset_surrogate_keys(
            df, existing_tables[table], df.columns[0]
        )
        for table, df in new_dims.items()
    }
    staged_dims = warehouse.stage(load_id, keyed_dims)
    funds, dates, investors = (
        existing_tables[table].unionByName(staged_dims[table]) for table in new_dims
    )
    loaded_facts = existing_tables["fact_transactions"]
    facts = star_schema.fact_transactions(transactions, investors, funds, dates)
    new_facts = _exclude_loaded_facts(
        facts, _filter_to_batch_seq_range(loaded_facts, transactions)
    )
    warehouse.stage(
        load_id,
        {
            "fact_transactions": star_schema.offset_surrogate_keys(
                new_facts, loaded_facts, "transaction_id"
            )
        },
    )
    return load_id


def _filter_to_batch_seq_range(loaded_facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter to the batch's ``seq`` range, collecting the bounds first so Parquet pushdown skips other batches' files."""
    min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
    return loaded_facts.where(F.col("seq").between(min_seq, max_seq))


def _exclude_loaded_facts(facts: DataFrame, loaded_facts: DataFrame) -> DataFrame:
    if loaded_facts.isEmpty():
        return facts
    join_keys = [
        "seq",
        "investor_id",
        "fund_id",
        "date_id",
        "transaction_type",
        "amount_inr",
    ]
    new_facts = materialize(facts.join(loaded_facts, join_keys, "left_anti"))
    conflict = semi_join(new_facts, loaded_facts, "seq").first()
    if conflict:
        raise LoadError(f"seq {conflict.seq} is already loaded for another transaction")
    return new_facts


def investor_activity(warehouse: Warehouse) -> DataFrame:
    """Return every investor in the warehouse with their transaction count, total amount and last transaction date."""
    views = warehouse_views(warehouse.tables())
    activity = (
        views["transactions"]
        .groupBy("investor_id")
        .agg(
            F.count("*").alias("facts"),
            F.sum("amount_inr").alias("amount"),
            F.max("date").alias("last_transaction_date"),
        )
    )
    return (
        views["investors"]
        .join(activity, "investor_id", "left")
        .select(
            "investor_code",
            "investor_id",
            "state",
            "kyc_status",
            F.coalesce("facts", F.lit(0)).alias("transaction_count"),
            F.coalesce("amount", F.lit(0.0)).alias("total_amount_inr"),
            "last_transaction_date",
        )
    )
