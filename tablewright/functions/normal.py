"""Column expressions for the normal distribution's quantile function, CDF and PDF."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import sql

MIN_DENSITY = 1e-300

# Numerator and denominator coefficients, highest power first, of the three rational functions in
# Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution" (1988).
_CENTRAL_COEFFICIENTS = (
    (2509.0809287301227, 5226.495278852854),
    (33430.57558358813, 28729.085735721943),
    (67265.7709270087, 39307.89580009271),
    (45921.95393154987, 21213.794301586597),
    (13731.69376550946, 5394.196021424751),
    (1971.5909503065513, 687.1870074920579),
    (133.14166789178438, 42.31333070160091),
    (3.3871328727963665, 1.0),
)
_TAIL_COEFFICIENTS = (
    (7.745450142783414e-4, 1.0507500716444169e-9),
    (2.2723844989269184e-2, 5.475938084995345e-4),
    (0.2417807251774506, 1.5198666563616457e-2),
    (1.2704582524523684, 0.14810397642748008),
    (3.6478483247632045, 0.6897673349851),
    (5.769497221460691, 1.6763848301838038),
    (4.630337846156546, 2.053191626637759),
    (1.4234371107496835, 1.0),
)
_FAR_TAIL_COEFFICIENTS = (
    (2.0103343992922881e-7, 2.0442631033899397e-15),
    (2.7115555687434876e-5, 1.421511758316446e-7),
    (1.2426609473880784e-3, 1.8463183175100548e-5),
    (2.6532189526576124e-2, 7.868691311456133e-4),
    (0.29656057182850487, 1.4875361290850615e-2),
    (1.7848265399172913, 0.1369298809227358),
    (5.463784911164114, 0.599832206555888),
    (6.657904643501103, 1.0),
)

# Coefficients, in the same layout, for the ratio of the upper tail to exp(-z * z / 2), from
# Hart et al., "Computer Approximations" (1968).
_TAIL_RATIO_COEFFICIENTS = (
    (0.0, 8.83883476483184e-2),
    (3.52624965998911e-2, 1.75566716318264),
    (0.700383064443688, 16.064177579207),
    (6.37396220353165, 86.7807322029461),
    (33.912866078383, 296.564248779674),
    (112.079291497871, 637.333633378831),
    (221.213596169931, 793.826512519948),
    (220.206867912376, 440.413735824752),
)


def _rational_function_sql(coefficients: Sequence[tuple[float, float]], x: str) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coeff: f"({acc} * {x} + {coeff})", map(sql.number, polynomial)
        )
        for polynomial in zip(*coefficients)
    )
    return f"{numerator} / {denominator}"


def normal_quantile(probability_col: str) -> Column:
    """Return the standard normal quantile of the named column, whose values must be in (0, 1)."""
    p = sql.quote(probability_col)
    offset = f"({p} - 0.5D)"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return F.expr(f"""CASE
        WHEN abs({offset}) <= 0.425D
            THEN {offset} * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"(0.180625D - {offset} * {offset})")}
        WHEN {r} <= 5 THEN sign({offset}) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"({r} - 1.6D)")}
        ELSE sign({offset}) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, f"({r} - 5)")}
        END""")


def normal_cdf(z_score_col: str) -> Column:
    """Evaluate the standard normal cumulative distribution function on the named column."""
    z = sql.quote(z_score_col)
    tail = f"exp(-{z} * {z} / 2) * {_rational_function_sql(_TAIL_RATIO_COEFFICIENTS, f'least(abs({z}), 40)')}"
    return F.expr(f"if({z} > 0, 1 - {tail}, {tail})")


def normal_density(x: Column, mean: Column, std: Column) -> Column:
    """Return the normal probability density, or 0 if it is below ``MIN_DENSITY``."""
    density = F.exp(-0.5 * F.pow((x - mean) / std, 2)) / (std * math.sqrt(2 * math.pi))
    return F.when(density < MIN_DENSITY, 0.0).otherwise(density)
