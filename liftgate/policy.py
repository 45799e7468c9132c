"""Settings and thresholds used to evaluate an experiment."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

# The two-sided 95% critical value, rounded to the precision used in the decision rules.
Z_95 = 1.96


@dataclass(frozen=True)
class Policy:
    """Default thresholds for the validity gates and rollout rules.

    Field names match the columns of the experiment registry, which can override them per
    experiment.

    Attributes:
        expected_share: Planned share of users in the treatment arm.
        srm_abs_share_tolerance: Maximum absolute deviation of the observed from the planned share.
        balance_std_diff_pass: Largest standardized feature difference that still passes.
        balance_std_diff_fail: Smallest standardized feature difference that fails.
        practical_threshold_abs: Smallest absolute conversion lift worth rolling out.
        guardrail_visit_floor_abs: Lowest acceptable absolute visit lift.
    """

    expected_share: float = 0.5
    srm_abs_share_tolerance: float = 0.005
    balance_std_diff_pass: float = 0.10
    balance_std_diff_fail: float = 0.25
    practical_threshold_abs: float = 0.001
    guardrail_visit_floor_abs: float = -0.002

    def __post_init__(self) -> None:
        for name, value in self.settings().items():
            if not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value}")

    def settings(self) -> dict[str, float]:
        """Return the settings as a dict keyed by field name."""
        return asdict(self)


DEFAULT_POLICY = Policy()
