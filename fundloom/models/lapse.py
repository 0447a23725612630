"""Predict which active recurring plans will lapse. A plan is one investor's SIP payments into one fund."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.finance import month_index
from fundloom.functions.numeric import finite_or_null
from fundloom.operators.common import filter_identified_transactions
from fundloom.operators.investors import filter_sip_payments
from fundloom.session import materialize

# A plan is active if it was paid within ACTIVE_WINDOW_DAYS, and has lapsed after LAPSE_DAYS without a payment.
ACTIVE_WINDOW_DAYS = 35
LAPSE_DAYS = 60

_RECENT_MONTHS = 4


def sip_lapse_prediction(
    transactions: DataFrame, horizon_days: int = 180, training_periods: int = 2
) -> DataFrame:
    """Return the lapse probability and actual outcome of each plan that was active at the cutoff date.

    The cutoff is ``horizon_days`` before the latest payment. A logistic regression is trained on the plans active one,
    two, ... horizons before that. Their outcomes were known by the cutoff, so no later data leaks into the features,
    the training labels or the model.
    """
    plans = materialize(
        _build_active_plan_features(transactions, horizon_days, training_periods)
    )
    probability = _fit_lapse_model(plans.where(F.col("period") > 0))
    test_plans = plans.where(F.col("period") == 0)
    return test_plans.select(
        "investor_id", "amfi_code", "lapsed", probability.alias("lapse_probability")
    )


def _build_active_plan_features(
    transactions: DataFrame, horizon_days: int, training_periods: int
) -> DataFrame:
    """Build the features and label of each plan active at each cutoff date. ``period`` 0 is the latest cutoff."""
    payments = filter_sip_payments(
        filter_identified_transactions(transactions), "amfi_code"
    )
    days_ago = F.col("days_ago")
    payment_date = F.col("transaction_date")
    attributes = _payment_attributes()
    cutoff_dates = [
        F.date_sub(F.max(payment_date), (period + 1) * horizon_days)
        for period in range(training_periods + 1)
    ]
    cutoffs = F.array(
        *(
            F.struct(day.alias("day"), month_index(day).alias("month"))
            for day in cutoff_dates
        )
    )
    payments_by_cutoff = (
        payments.withColumns(
            {
                **attributes,
                "month": month_index(payment_date),
                "cuts": payments.agg(cutoffs).scalar(),
            }
        )
        .select("*", F.posexplode("cuts").alias("period", "cut"))
        .withColumns(
            {
                "days_ago": F.datediff("cut.day", payment_date),
                "months_ago": F.col("cut.month") - F.col("month"),
            }
        )
        .where(days_ago >= -horizon_days)
    )
    return (
        payments_by_cutoff.groupBy("investor_id", "amfi_code", "period")
        .agg(
            F.min(F.when(days_ago >= 0, days_ago)).alias("idle_days"),
            (F.min(days_ago) >= LAPSE_DAYS - horizon_days).alias("lapsed"),
            _aggregate_features(attributes).alias("features"),
        )
        .where(F.col("idle_days") < ACTIVE_WINDOW_DAYS)
    )


def _payment_attributes() -> dict[str, Column]:
    """Return per-payment feature expressions describing the plan and investor, keyed by column name."""
    min_age = F.regexp_substr("age_group", F.lit(r"\d{1,3}")).cast("int")
    return {
        "log_amount": F.log("amount_inr"),
        "log_income": F.log(finite_or_null(F.col("annual_income_lakh"))),
        "by_mandate": F.col("payment_mode").startswith("Mandate").cast("int"),
        "young": (min_age < 25).cast("int"),
        "large_city": (F.col("city_tier") == "T30").cast("int"),
    }


def _aggregate_features(attribute_cols: Iterable[str]) -> Column:
    """Aggregate a plan's payments up to the cutoff into a feature array.

    The collected set stays small because it holds at most one entry per calendar month.
    """
    days_ago = F.col("days_ago")
    months_ago = F.col("months_ago")
    is_observed = days_ago >= 0
    paid_months = F.collect_set(F.when(months_ago >= 1, months_ago))
    months_due = F.max(months_ago)
    recent_paid_months = F.filter(
        paid_months, lambda month_offset: month_offset <= _RECENT_MONTHS
    )

    log_tenure = F.log1p(F.max(days_ago))
    is_overdue = F.min(F.when(is_observed, days_ago)) > 31
    missed_rate = F.try_divide(
        months_due - F.size(paid_months), months_due + _RECENT_MONTHS
    )
    recent_missed_count = F.least(months_due, F.lit(_RECENT_MONTHS)) - F.size(
        recent_paid_months
    )
    log_payments_per_month = F.log(
        F.greatest(
            F.try_divide(F.count_if(is_observed), F.max(months_ago) + 1), F.lit(1.0)
        )
    )
    history_features = [
        log_tenure,
        is_overdue,
        missed_rate,
        recent_missed_count,
        log_payments_per_month,
    ]
    features = history_features + [
        F.avg(F.when(is_observed, F.col(name))) for name in attribute_cols
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def _fit_lapse_model(train_plans: DataFrame) -> Column:
    """Fit a logistic regression and return the lapse probability as an expression over ``features``.

    Falls back to the smoothed lapse rate if the training data does not contain both classes.
    """
    num_plans, num_lapsed = train_plans.agg(F.count("*"), F.count_if("lapsed")).first()
    if num_lapsed in (0, num_plans):
        return F.lit((num_lapsed + 1) / (num_plans + 2))
    examples = train_plans.select(
        array_to_vector("features").alias("features"),
        F.col("lapsed").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5).fit(examples)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
