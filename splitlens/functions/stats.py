"""Tail probabilities and rounding as native Spark expressions.

Spark SQL has no error function or incomplete beta, but the JVM ships Apache Commons Math, whose
special functions ``reflect`` calls per row. These expressions only ever run on result rows (one
per arm, metric and request), so their cost does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z: erfc(|z| / sqrt 2). NULL stays NULL."""
    arg = F.abs(z) / F.lit(math.sqrt(2.0))
    return F.when(z.isNotNull(), F.reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double"))


def student_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's T with ``dof`` degrees of freedom.

    Equal to the regularised incomplete beta I(dof / (dof + t^2); dof / 2, 1 / 2).
    """
    nu = dof.cast("double")
    x = nu / (nu + t * t)
    p = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, nu / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNotNull() & nu.isNotNull() & (nu > 0), p.cast("double"))


def chi_square_upper_p(x: Column, dof: Column) -> Column:
    """P(X >= x) for a chi-square X: the regularised upper gamma function Q(dof / 2, x / 2); under 1e-12 it is 0."""
    p = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), dof.cast("double") / 2, x / 2).cast("double")
    return F.when(p < 1e-12, 0.0).otherwise(p)


def round_half_even(x: Column, digits: int = 4) -> Column:
    """Scale, round half to even, unscale: 0.00015 -> 0.0001 and 0.03125 -> 0.0312."""
    scale = F.lit(float(10**digits))
    return F.rint(x * scale) / scale


def exact_part(c: Column) -> Column:
    """A double as decimal with nine places; sums of these don't depend on the order of rows."""
    return F.when(F.abs(c) < 1e18, c).cast("decimal(38,9)")


def rest_part(c: Column) -> Column:
    """What ``exact_part`` leaves of a double: further places, or all of a very large value."""
    return F.when(F.abs(c) < 1e18, c - exact_part(c).cast("double")).when(~F.isnan(c), c)


def whole(exact: Column, rest: Column) -> Column:
    """The double that summed exact and rest parts make together; 0 for empty sums."""
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))
