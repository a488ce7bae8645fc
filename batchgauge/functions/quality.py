"""Specification limits and process capability indices."""

from __future__ import annotations

import numpy as np

from batchgauge.functions.numbers import round_half_even
from batchgauge.functions.sql import double_literal
from batchgauge.settings import LimitRule, RelativeLimits

LIMITS = ("lsl", "usl", "lsl_valid", "usl_valid")

# A process is capable if Cpk >= CAPABLE_CPK, and incapable if Cpk < INCAPABLE_CPK.
CAPABLE_CPK = 1.33
INCAPABLE_CPK = 1.0

# Tolerance for comparing computed doubles, so that floating-point error never raises an alarm.
EPSILON = 1e-9


def round_index(value: str) -> str:
    """Round a mean or capability index to four decimal places."""
    return round_half_even(value, 4)


def round_rate(value: str) -> str:
    """Round a limit or rate to six decimal places."""
    return round_half_even(value, 6)


def compute_limits(target: str, rule: LimitRule) -> dict[str, str]:
    """Compute the specification limits (`lsl`, `usl`) and the wider plausibility limits around a target."""
    if isinstance(rule, RelativeLimits):
        # The plant defines its factors in single precision: a target of 100 has an upper limit of 102.999997.
        offsets = (-rule.tolerance, rule.tolerance, -rule.plausible, rule.plausible)
        bounds = [
            f"{target} * {double_literal(np.float32(1) + np.float32(offset))}"
            for offset in offsets
        ]
    else:
        spec_margin = half_tolerance(target, rule)
        valid_margin = f"if({target} < {double_literal(rule.threshold)}, {double_literal(rule.plausible)}, {double_literal(rule.large_plausible)})"
        bounds = [
            f"{target} - {spec_margin}",
            f"{target} + {spec_margin}",
            f"{target} - {valid_margin}",
            f"{target} + {valid_margin}",
        ]
    return {name: round_rate(bound) for name, bound in zip(LIMITS, bounds, strict=True)}


def half_tolerance(target: str, rule: LimitRule) -> str:
    """Return the nominal distance from a target to either specification limit."""
    if isinstance(rule, RelativeLimits):
        return f"({target} * {double_literal(rule.tolerance)})"
    return f"if({target} < {double_literal(rule.threshold)}, {double_literal(rule.tolerance)}, {double_literal(rule.large_tolerance)})"


def cp(sigma: str, lsl: str, usl: str) -> str:
    """Compute potential capability: the tolerance width divided by six sigma. Return null if sigma is zero."""
    return round_index(f"try_divide({usl} - {lsl}, 6 * {sigma})")


def ca(mean: str, lsl: str, usl: str) -> str:
    """Compute the mean's signed offset from the midpoint of the specification limits, in measurement units."""
    return round_index(f"{mean} - ({usl} + {lsl}) / 2")


def cpk(cp_value: str, mean: str, sigma: str, target: str) -> str:
    """Compute actual capability: Cp minus the mean's distance from the target in units of three sigma."""
    return round_index(f"{cp_value} - try_divide(abs({mean} - {target}), 3 * {sigma})")


def rounded_rate(numerator: str, denominator: str) -> str:
    """Compute a rounded rate; return null if the denominator is zero."""
    return round_rate(f"try_divide({numerator}, {denominator})")


def side_average(op_index: str, mc_index: str) -> str:
    """Average an index over both sides; return null if either is null."""
    return round_index(f"({op_index} + {mc_index}) / 2")
