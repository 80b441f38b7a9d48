"""The two-sided tail probability of Student's t distribution.

It equals the regularized incomplete beta function I(x; v/2, 1/2) at x = v / (v + t^2), evaluated here by the
continued fraction of Abramowitz and Stegun 26.5.8, which preserves relative accuracy in the extreme tail.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_P_VALUE = 1e-300

_FRACTION_DEPTH = 100
_GAMMA_SHIFT = 16


def two_sided_p_value(t: str, degrees_of_freedom: str) -> Column:
    """Compute P(|T| >= |t|) from two SQL expressions. Returns 0 below 1e-300, and null if `t` is null."""
    half_df = f"(({degrees_of_freedom}) / 2D)"
    odds = f"(pow({t}, 2) / ({degrees_of_freedom}))"
    x = f"(1 / (1 + {odds}))"
    complement = f"({odds} / (1 + {odds}))"
    density = f"exp(-{half_df} * log1p({odds})) * sqrt({complement} / pi()) * {_gamma_ratio(half_df)}"
    # The continued fraction converges quickly on one side of the mode; use symmetry for the other side.
    tail = f"{density} / ({half_df} * {_continued_fraction(x, half_df, '0.5D')})"
    centre = f"1 - 2 * {density} / {_continued_fraction(complement, '0.5D', half_df)}"
    return expr(f"""
        CASE WHEN {t} IS NULL THEN NULL
             WHEN {x} >= ({half_df} + 1) / ({half_df} + 2.5D) THEN {centre}
             WHEN {tail} >= {MIN_P_VALUE} THEN {tail}
             ELSE 0D END
    """)


def _continued_fraction(x: str, a: str, b: str) -> str:
    odd = f"({a} + m) * ({a} + {b} + m) / (({a} + 2 * m) * ({a} + 2 * m + 1))"
    even = f"(m + 1) * ({b} - m - 1) / (({a} + 2 * m + 1) * ({a} + 2 * m + 2))"
    return f"aggregate(sequence({_FRACTION_DEPTH}, 0), 1D, (rest, m) -> 1 - {odd} * {x} / (1 + {even} * {x} / rest))"


def _gamma_ratio(a: str) -> str:
    """Build SQL for Gamma(a + 1/2) / Gamma(a) using a shifted asymptotic series and downward recurrence."""
    z = f"({a} + {_GAMMA_SHIFT})"
    series = f"sqrt({z}) * exp(-1 / (8 * {z}) + pow({z}, -3) / 192 - pow({z}, -5) / 640 + pow({z}, -7) * 17 / 14336)"
    recurrence = f"(ratio, step) -> ratio * ({a} + step) / ({a} + step + 0.5D)"
    return f"aggregate(sequence(0, {_GAMMA_SHIFT - 1}), {series}, {recurrence})"
