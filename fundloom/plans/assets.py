"""Load fund house assets under management (AUM) into the warehouse and compute trends across snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import finite_or_null, percent_of
from fundloom.operators import star_schema
from fundloom.operators.ranking import with_row_number
from fundloom.session import stored
from fundloom.sources.warehouse import Warehouse

_SNAPSHOT_KEY = ["fund_house", "date"]


def load_assets(warehouse: Warehouse, aum_by_fund_house: DataFrame) -> None:
    """Upsert the largest finite incoming AUM per fund house and date into ``fact_aum`` and register the views.

    Missing dates are added to ``dim_date``. Existing surrogate keys and rows absent from the batch are preserved.
    Nothing is written if the batch has no inserts or updates.
    """
    tables = warehouse.tables()
    existing = _join_date_dimension(tables["fact_aum"], tables["dim_date"])
    by_snapshot = aum_by_fund_house.dropna(subset=_SNAPSHOT_KEY).groupBy(_SNAPSHOT_KEY)
    incoming = by_snapshot.agg(
        F.struct(F.max(finite_or_null(F.col("aum_crore"))).alias("aum_crore")).alias(
            "new"
        )
    )
    merged = stored(existing.join(incoming, _SNAPSHOT_KEY, "full"))
    is_new = F.col("aum_id").isNull()
    is_in_batch = F.col("new").isNotNull()
    if not merged.where(
        is_new | is_in_batch & ~F.col("new.aum_crore").eqNullSafe(F.col("aum_crore"))
    ).isEmpty():
        load_id = warehouse.next_load()
        new_dates = star_schema.dim_date(
            merged.select("date")
            .distinct()
            .join(tables["dim_date"], "date", "left_anti")
        )
        new_dates = star_schema.offset_surrogate_keys(
            new_dates, tables["dim_date"], "date_id"
        )
        staged = warehouse.stage(load_id, {"dim_date": new_dates})
        date_lookup = F.broadcast(
            tables["dim_date"].unionByName(staged["dim_date"]).select("date", "date_id")
        )

        updated = merged.withColumn(
            "aum_crore", F.nvl2("new", "new.aum_crore", "aum_crore")
        )
        inserts = star_schema.offset_surrogate_keys(
            with_row_number(updated.where(is_new), _SNAPSHOT_KEY, "aum_id"),
            existing,
            "aum_id",
        )
        warehouse.stage(
            load_id,
            {
                "fact_aum": updated.where(~is_new)
                .unionByName(inserts)
                .join(date_lookup, "date")
            },
        )
        warehouse.commit(load_id, f"assets {load_id}")
    warehouse.register()


def compute_aum_trends(warehouse: Warehouse) -> DataFrame:
    """Return each AUM snapshot with its market share on that date and growth since the house's previous snapshot."""
    tables = warehouse.tables()
    aum = F.col("aum_crore")
    facts = _join_date_dimension(tables["fact_aum"], tables["dim_date"])
    house_window = Window.partitionBy("fund_house").orderBy("date")
    totals = F.broadcast(facts.groupBy("date").agg(F.sum(aum).alias("total")))
    return facts.join(totals, "date").select(
        *facts.columns,
        percent_of(aum, F.col("total")).alias("market_share_pct"),
        F.lag("date").over(house_window).alias("previous_date"),
        ((F.try_divide(aum, F.lag(aum).over(house_window)) - 1) * 100).alias(
            "growth_pct"
        ),
    )


def _join_date_dimension(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Join AUM facts to their dates. Like every broadcast in this module, this one has at most one row per date."""
    return facts.join(F.broadcast(dates), "date_id").select(
        "aum_id", *_SNAPSHOT_KEY, "aum_crore"
    )
