"""Distribution functions as Spark column expressions.

Spark SQL has no distribution functions, so these call the Apache Commons Math
special functions that ship with Spark, through the built-in ``reflect``. They run
on the executors, once per row of the (small) statistics tables they are used on.
Undefined inputs give NULL rather than an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    ok = _finite(x) & _finite(a) & _finite(b) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    value = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"),
                      x.cast("double"), a.cast("double"), b.cast("double")).cast("double")
    return F.when(ok, value)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` (real) degrees of freedom."""
    return regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5))


def welch(difference: Column, var_a: Column, n_a: Column, var_b: Column, n_b: Column) -> tuple[Column, Column]:
    """Welch's t for a difference of two means, and its two-sided p.

    NULL where a group has fewer than two values or neither group varies.
    """
    a, b = F.try_divide(var_a, n_a), F.try_divide(var_b, n_b)
    defined = (n_a >= 2) & (n_b >= 2) & ((a + b) > 0)
    t = F.when(defined, difference / F.sqrt(a + b))
    dof = F.when(defined, (a + b) ** 2 / (a ** 2 / (n_a - 1) + b ** 2 / (n_b - 1)))
    return t, student_t_two_sided_p(t, dof)


def f_upper_tail(w: Column, d1: Column, d2: Column) -> Column:
    """P(F >= w) for an F(d1, d2) variable."""
    return F.when(w >= 0, regularized_beta(d2 / (d2 + d1 * w), d2 / 2.0, d1 / 2.0))


def erfc(x: Column) -> Column:
    return F.when(_finite(x), F.reflect(F.lit(_ERF), F.lit("erfc"), x.cast("double")).cast("double"))


def normal_upper_tail(z: Column) -> Column:
    """1 - Phi(z)."""
    return erfc(z / math.sqrt(2.0)) * 0.5


def normal_ppf_lower(p: Column) -> Column:
    """Phi^-1(p) for 0 < p <= 0.5, computed on the tail for accuracy."""
    ok = _finite(p) & (p > 0) & (p <= 1)
    value = F.reflect(F.lit(_ERF), F.lit("erfcInv"), (p * 2.0).cast("double")).cast("double")
    return F.when(ok, -math.sqrt(2.0) * value)


def polynomial(coefficients: list[float], x: Column) -> Column:
    """c0 + c1 x + c2 x^2 + ... by Horner's rule."""
    acc = F.lit(float(coefficients[-1]))
    for c in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(float(c))
    return acc
