"""Tail probabilities for test statistics. P-values below 1e-12 are reported as 0."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

MIN_P_VALUE = 1e-12

_CONVERGENCE_TOLERANCE = 1e-15
_TINY = 1e-300
_NORMAL_APPROXIMATION_DOF = 1e8


def normal_two_sided(z: float) -> float:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _clamp_p_value(math.erfc(abs(z) / math.sqrt(2)))


def student_two_sided(t: float, dof: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``dof`` degrees of freedom."""
    if t * t == 0 or dof > _NORMAL_APPROXIMATION_DOF:
        return normal_two_sided(t)
    a, b = dof / 2, 0.5
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(
        b * math.log(one_minus_x) - a * math.log1p(t * t / dof) - log_beta
    )
    if x < (a + 1) / (a + b + 2):
        return _clamp_p_value(
            prefactor / (a * _continued_fraction(1.0, _beta_terms(a, b, x)))
        )
    return _clamp_p_value(
        1 - prefactor / (b * _continued_fraction(1.0, _beta_terms(b, a, one_minus_x)))
    )


def chi_square_upper(statistic: float, dof: int) -> float:
    """Return the upper-tail p-value of ``statistic`` under the chi-square distribution."""
    if dof == 0 or statistic <= 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        terms = ((-step * (step - a), x + 2 * step + 1 - a) for step in count(1))
        return _clamp_p_value(prefactor / _continued_fraction(x + 1 - a, terms))
    term = series = 1 / a
    step = 0
    while term > series * _CONVERGENCE_TOLERANCE:
        step += 1
        term *= x / (a + step)
        series += term
    return _clamp_p_value(1 - prefactor * series)


def _beta_terms(a: float, b: float, x: float) -> Iterator[tuple[float, float]]:
    """Yield the terms of the incomplete beta function's continued fraction (Abramowitz and Stegun 26.5.8)."""
    for m in count():
        if m:
            yield m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), 1.0
        yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` by Lentz's method until two consecutive steps are in tolerance."""
    value, c, d, converged_steps = b0, b0, 0.0, 0
    while converged_steps < 2:
        numerator, denominator = next(terms)
        d = 1 / (denominator + numerator * d or _TINY)
        c = denominator + numerator / c or _TINY
        value *= c * d
        converged_steps = (
            0 if abs(c * d - 1) > _CONVERGENCE_TOLERANCE else converged_steps + 1
        )
    return value


def _clamp_p_value(p_value: float) -> float:
    return 0.0 if p_value < MIN_P_VALUE else min(p_value, 1.0)
