"""The business rules that decide which contracts and leases are counted."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date


@dataclass(frozen=True)
class Rules:
    """Dates, labels and ids for one rollout. The defaults match the source system's codes.

    Attributes:
        cutover: The date on which the new service version became available.
        legacy_version: `contract.service_version` before the conversion.
        new_version: `contract.service_version` after the conversion.
        inspection_id: `config.id` of the legacy inspection package.
        full_service_id: `config.id` of the legacy full-service package.
        basic_marker: Substring that identifies basic-tier package names.
        comfort_marker: Substring that identifies comfort-tier package names.
        unlimited_marker: Substring that identifies unlimited-tier package names.
        live_states: The values of `leasing.state` in which a leased bike is in use.
        running_state_ids: The values of `contract.state_id` in which a contract is in force.
        opt_in: `contract.consent_option` of an employer that accepts the new version.
        opt_out: `contract.consent_option` of an employer that declines the new version.
        top_contracts: The number of contracts included in the largest-contract reports.
        target_percent: The rollout target, as a percentage of eligible employees.
    """

    cutover: date = date(2025, 6, 25)
    legacy_version: str = "1.0"
    new_version: str = "2.0"
    inspection_id: int = 1
    full_service_id: int = 3
    basic_marker: str = "Tier Basic"
    comfort_marker: str = "Tier Comfort"
    unlimited_marker: str = "Tier Unlimited"
    live_states: tuple[str, ...] = ("active", "ending")
    running_state_ids: tuple[int, ...] = (5, 7, 8, 12, 13, 14, 16)
    opt_in: str = "opt-in"
    opt_out: str = "opt-out"
    top_contracts: int = 4000
    target_percent: int = 70

    def __post_init__(self) -> None:
        if self.legacy_version == self.new_version:
            raise ValueError("legacy_version and new_version must differ")
        if self.inspection_id == self.full_service_id:
            raise ValueError("inspection_id and full_service_id must differ")
        if self.top_contracts < 1:
            raise ValueError("top_contracts must be positive")
        if not 0 < self.target_percent <= 100:
            raise ValueError("target_percent must lie between 1 and 100")

    @property
    def versions(self) -> tuple[str, str]:
        return self.legacy_version, self.new_version

    @property
    def legacy_package_ids(self) -> tuple[int, int]:
        return self.inspection_id, self.full_service_id

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object; omitted fields keep their defaults."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        if "cutover" in values:
            values["cutover"] = date.fromisoformat(values["cutover"])
        return cls(**values)


DEFAULT_RULES = Rules()

# Default as-of date. Reports never read the system clock, so reruns are reproducible.
DEFAULT_AS_OF = date(2026, 9, 17)
