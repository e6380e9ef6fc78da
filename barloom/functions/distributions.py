"""Tail probabilities of the test statistics."""

import math

# MacKinnon (1994), Journal of Business & Economic Statistics 12: the Dickey-Fuller t-ratio of one
# series with a constant. Valid range, cutoff between tails, and polynomial coefficients by ascending power.
TAU_MIN, TAU_SWITCH, TAU_MAX = -18.83, -1.61, 2.74
LOWER_TAIL_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
UPPER_TAIL_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)


def unit_root_p_value(t_ratio: float) -> float:
    """Return the p-value of a Dickey-Fuller t-ratio under the null hypothesis of a unit root."""
    if t_ratio < TAU_MIN:
        return 0.0
    if t_ratio > TAU_MAX:
        return 1.0
    coefficients = (
        LOWER_TAIL_COEFFICIENTS if t_ratio <= TAU_SWITCH else UPPER_TAIL_COEFFICIENTS
    )
    z_score = sum(
        coefficient * t_ratio**power for power, coefficient in enumerate(coefficients)
    )
    return 0.5 * math.erfc(-z_score / math.sqrt(2))


def f_upper_tail(statistic: float, numerator_df: int, denominator_df: int) -> float:
    """Return the probability that an F-distributed variable exceeds `statistic` (the survival function)."""
    if statistic <= 0:
        return 1.0
    a, b = denominator_df / 2, numerator_df / 2
    x = a / (a + b * statistic)
    one_minus_x = b * statistic / (a + b * statistic)
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(x, one_minus_x, a, b)
    return 1 - _incomplete_beta(one_minus_x, x, b, a)


def _incomplete_beta(x: float, one_minus_x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function for x below the mean.

    The continued fraction (NIST DLMF 8.17.22) is evaluated by backward recurrence. The number of
    terms grows with the square root of the larger parameter.
    """
    fraction = 1.0
    for m in range(20 + 2 * math.isqrt(int(max(a, b))), -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )
