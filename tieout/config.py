"""Audit configuration: the as-of date and leak detection thresholds."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class AuditConfig:
    """Parameters for an audit run. Jobs never read the wall clock, so audits are reproducible.

    Attributes:
        as_of: The audit date.
        stall_days: An open deal is stalled after more than this many days in one stage.
        churn_days: Flag silent churn when an active contract's last billed month is older than this.
        tolerance: Differences of up to this many euros are treated as rounding noise.
        maturity_months: Minimum cohort age to measure, so that it has been through a renewal cycle.
        nrr_floor: Cohorts with net revenue retention below this ratio are flagged as decayed.
        payout_delay_days: Commission is due this many days after a deal closes.
        include_never_billed: Also report active contracts without any invoice as under-billed.
            They are excluded by default, since billing may not have started yet.
    """

    as_of: date = date(2026, 5, 31)
    stall_days: int = 100
    churn_days: int = 90
    tolerance: Decimal = Decimal("1.00")
    maturity_months: int = 12
    nrr_floor: Decimal = Decimal("0.95")
    payout_delay_days: int = 30
    include_never_billed: bool = False

    def __post_init__(self) -> None:
        # A float threshold would turn exact decimal comparisons into floating-point ones.
        for name in ("tolerance", "nrr_floor"):
            object.__setattr__(self, name, Decimal(str(getattr(self, name))))
        for name, value in asdict(self).items():
            if name != "as_of" and not (math.isfinite(value) and value >= 0):
                raise ValueError(f"{name} must be finite and not negative, got {value}")

    def as_text(self) -> dict[str, str]:
        """Serialize the parameters to strings, to be stored as metadata with the results."""
        return {
            name: f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_text(cls, serialized: dict[str, str]) -> AuditConfig:
        """Deserialize a config from the output of ``as_text``."""
        parsers = {
            date: date.fromisoformat,
            bool: "True".__eq__,
            int: int,
            Decimal: Decimal,
        }
        field_types = {name: type(default) for name, default in asdict(cls()).items()}
        return cls(
            **{
                name: parsers[field_types[name]](text)
                for name, text in serialized.items()
            }
        )


DEFAULT_CONFIG = AuditConfig()
