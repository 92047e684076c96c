"""Numeric expressions. Spark orders NaN above every number, so rules apply ``finite_or_null`` before comparing."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    stddev_pop,
    when,
)

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Rational approximations of the normal quantile (Wichura 1988, algorithm AS 241): numerator and denominator
# coefficients, highest power first, for the central region, the tails and the far tails.
_CENTRAL_COEFFICIENTS = (
    (
        2.5090809287301226727e3,
        3.3430575583588128105e4,
        6.7265770927008700853e4,
        4.5921953931549871457e4,
        1.3731693765509461125e4,
        1.9715909503065514427e3,
        1.3314166789178437745e2,
        3.3871328727963666080,
    ),
    (
        5.2264952788528545610e3,
        2.8729085735721942674e4,
        3.9307895800092710610e4,
        2.1213794301586595867e4,
        5.3941960214247511077e3,
        6.8718700749205790830e2,
        4.2313330701600911252e1,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.74545014278341407640e-4,
        2.27238449892691845833e-2,
        2.41780725177450611770e-1,
        1.27045825245236838258,
        3.64784832476320460504,
        5.76949722146069140550,
        4.63033784615654529590,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.47593808499534494600e-4,
        1.51986665636164571966e-2,
        1.48103976427480074590e-1,
        6.89767334985100004550e-1,
        1.67638483018380384940,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        1.24266094738807843860e-3,
        2.65321895265761230930e-2,
        2.96560571828504891230e-1,
        1.78482653991729133580,
        5.46378491116411436990,
        6.65790464350110377720,
    ),
    (
        2.04426310338993978564e-15,
        1.42151175831644588870e-7,
        1.84631831751005468180e-5,
        7.86869131145613259100e-4,
        1.48753612908506148525e-2,
        1.36929880922735805310e-1,
        5.99832206555887937690e-1,
        1.0,
    ),
)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_finite(values: Iterable[Column | str]) -> Column:
    return all_of(map(is_finite, values))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def add_up(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        otherwise
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double (sign, exponent and surrounding spaces allowed); null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def is_constant(value: Column | str) -> Column:
    """Check whether all values in a group are equal. Rounding errors can make their computed variance nonzero."""
    return F.min(value) == F.max(value)


def mean(value: Column | str) -> Column:
    """Return the group mean, which is exact when all values are equal."""
    return clamp(avg(value), F.min(value), F.max(value))


def population_std(value: Column | str) -> Column:
    """Return the group's population standard deviation, which is exactly 0 when all values are equal."""
    return when(is_constant(value), 0.0).otherwise(stddev_pop(value))


def _evaluate_rational(x: Column, coefficients: Sequence[Sequence[float]]) -> Column:
    numerator, denominator = (
        reduce(lambda acc, c: acc * x + c, polynomial) for polynomial in coefficients
    )
    return numerator / denominator


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile of a probability strictly between 0 and 1, accurate to about 16 digits."""
    offset = probability - 0.5
    tail_arg = sqrt(-log(least(probability, 1 - probability)))
    tail = when(
        tail_arg <= 5, _evaluate_rational(tail_arg - 1.6, _TAIL_COEFFICIENTS)
    ).otherwise(_evaluate_rational(tail_arg - 5, _FAR_TAIL_COEFFICIENTS))
    central = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_COEFFICIENTS
    )
    return when(F.abs(offset) <= 0.425, central).otherwise(signum(offset) * tail)
