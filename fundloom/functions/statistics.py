"""Statistical functions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Unlike testing for a positive variance, this is not affected by floating-point error.
    """
    return F.min(value) < F.max(value)


def population_std(value: Column) -> Column:
    """Return the population standard deviation aggregate, exactly 0 for constant values regardless of partitioning."""
    return F.when(~has_multiple_values(value), 0.0).otherwise(F.stddev_pop(value))


def correlation_p_value(r: Column, dof: Column) -> Column:
    """Return the two-sided t-test p-value of a Pearson correlation ``r``, or null if ``dof`` is less than 1.

    This is also the p-value of the slope in a simple linear regression. Integer degrees of freedom allow a finite
    series (Abramowitz and Stegun, 26.7.3 and 26.7.4), evaluated here from its last term using Horner's rule.
    """
    sine = F.abs(r)
    cosine_squared = 1 - r * r
    parity = dof % 2
    series = F.aggregate(
        F.sequence(F.greatest(F.floor(dof / 2), F.lit(0)), F.lit(0), F.lit(-1)),
        F.lit(0.0),
        lambda acc, k: F.when(k == 0, acc).otherwise(
            1 + acc * cosine_squared * (1 - 1 / (2 * k + parity))
        ),
    )
    central_prob = F.when(parity == 0, sine * series).otherwise(
        (F.asin(sine) + sine * F.sqrt(cosine_squared) * series) * (2 / math.pi)
    )
    return F.when(r.isNotNull() & (dof >= 1), F.greatest(1 - central_prob, F.lit(0.0)))
