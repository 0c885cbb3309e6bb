"""Generate random synthetic source data with frequent nulls, ties and boundary values."""

from __future__ import annotations

import random
from datetime import datetime, time, timedelta

from tests.support.sources import PACKAGES, UNKNOWN_PACKAGE, Row, day

# Dates around the cutover, year boundaries, the default report date and a daylight-saving gap.
_DAYS = [
    day(text)
    for text in """2024-12-27 2024-12-30 2025-01-02 2025-06-24 2025-06-25 2025-06-26 2025-07-01
        2025-12-22 2025-12-28 2025-12-31 2026-01-01 2026-03-29 2026-05-31 2026-06-01 2026-08-31
        2026-09-01 2026-09-17 2026-09-18""".split()
]
_TIMES = [time(0), time(0, 0, 0, 1), time(2, 30), time(10), time(23, 59, 59, 999_999)]

# Mondays, their adjacent dates, and dates exactly 30 days apart.
_FEED_DAYS = [
    day(text)
    for text in "2026-09-20 2026-09-21 2026-10-20 2026-10-21 2026-10-25 2026-12-21".split()
]

_NAMES = [None, "", " ", "LS-1", "ls-1", " LS-1  ", "LS-1\t", "Ä-2", "ä-2", 'a "b";\nc']
_FIELDS = [
    "",
    " 7",
    "+7",
    "-0",
    "007",
    "7\n",
    "٧",
    "2147483648",
    "9" * 19,
    "1.0",
    "T",
    "t",
    '"x"',
]
_FIELDS += [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2025-02-29",
    "2024-02-29",
    "2025-6-1",
]

_PARTNERS, _CONTRACTS, _LEASES = 60, 150, 1500


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def link(self, max_id: int) -> int | None:
        """Return a skewed foreign key: a third reference id 1, and some are null or orphaned."""
        if self.random.random() < 1 / 3:
            return 1
        return (
            None
            if self.random.random() < 0.1
            else self.random.randint(1, max_id + max_id // 10)
        )

    def moment(self, dates: list) -> datetime:
        return datetime.combine(self.pick(*dates), self.pick(*_TIMES))

    def contract(self, number: int) -> Row:
        return {
            "id": number,
            "partner_id": self.link(_PARTNERS),
            "sign_date": self.pick(None, day("2013-01-07"), *_DAYS[:8]),
            "consent_date": self.pick(
                *[None] * 5, day("2031-08-03"), *_DAYS[:7], *_DAYS
            ),
            "consent_option": self.pick(
                None, None, "", "opt-in", "opt-in", "opt-out", "Opt-Out"
            ),
            "consent_status": self.pick(None, "", " open", "done"),
            "service_version": self.pick(None, "2", "2.0 ", *["1.0"] * 4, *["2.0"] * 6),
            "state_id": self.pick(None, 1, 6, 5, 7, 8, 12, 13, 14, 16),
            "employee_count": self.pick(
                None, -1, 0, 1, 7, 10, 10, 10, 70_000, 2_000_000_000
            ),
            "is_mandatory": self.pick(None, True, False, False),
        }

    def lease(self, number: int) -> Row:
        future_date = day("2040-01-31") + timedelta(days=self.random.randint(0, 400))
        return {
            "id": number,
            "contract_id": self.link(_CONTRACTS),
            "name": self.pick(*_NAMES, f"LS-{number}"),
            "create_date": self.moment(_DAYS) if self.random.random() < 0.95 else None,
            "start_date": self.pick(
                None, None, day("1970-01-01"), future_date, future_date, *_DAYS[3:]
            ),
            "state": self.pick(None, "", "Active", "closed", *["active", "ending"] * 5),
            "config_id": self.pick(
                None, None, 1, 3, UNKNOWN_PACKAGE, *(p["id"] for p in PACKAGES)
            ),
            "change_type_id": self.pick(*[None] * 6, 1, 77),
            "changed": self.pick(None, "yes", "no"),
            "previous_id": self.pick(
                number, number - 1, number + 1, self.link(_LEASES)
            ),
        }

    def feed(self, make_row, max_id: int, num_changes: int) -> list[Row]:
        rows = []
        for change_id in range(num_changes):
            row = make_row(self.link(max_id) or max_id + 1)
            op = self.pick("insert", "update", "update", "delete")
            changed_at = self.moment(_FEED_DAYS)
            if "consent_date" in row and self.random.random() < 0.3:
                row["consent_date"] = changed_at.date()
            if op == "delete" and self.random.random() < 0.5:
                row = {"id": row["id"]}
            delay = timedelta(seconds=self.pick(-0.5, 0, 0.999999, 60, 86_400 * 40))
            row.update(
                change_id=change_id,
                op=op,
                changed_at=changed_at,
                received_at=changed_at + delay,
            )
            rows += [row] * self.pick(1, 1, 1, 2, 3)
        self.random.shuffle(rows)
        return rows

    def export_line(self) -> str | None:
        fields = [
            "12",
            "-3",
            "2020-01-15",
            "",
            " opt-in",
            "done",
            "2.0",
            "5",
            "10",
            "f",
        ]
        for _ in range(self.pick(0, 1, 1, 2)):
            fields[self.random.randrange(len(fields))] = self.pick(*_FIELDS)
        line = ";".join(fields)
        return self.pick(
            *[line] * 20, None, "", "id", "id;partner_id", "ID;", line + ";", line[:9]
        )

    def tables(self) -> dict[str, list[Row]]:
        contracts = [self.contract(number) for number in range(1, _CONTRACTS + 1)]
        contracts[0].update(
            service_version="2.0", is_mandatory=False, consent_date=_DAYS[4]
        )
        partners = [
            {
                "id": number,
                "name": self.pick(*_NAMES),
                "parent_id": self.link(_PARTNERS),
            }
            for number in range(1, _PARTNERS + 1)
        ]
        for partner, parent_id in zip(partners, [None, 2, 4, 3, 3]):
            partner["parent_id"] = parent_id
        return {
            "contract": contracts,
            "leasing": [self.lease(number) for number in range(1, _LEASES + 1)],
            "partner": partners,
            "config": [
                package for package in PACKAGES if package["name"] != "FullService"
            ],
            "change_type": [
                {"id": 1, "name": "Change of rider"},
                {"id": 2, "name": None},
            ],
            "contract_feed": self.feed(self.contract, _CONTRACTS, 300),
            "leasing_feed": self.feed(self.lease, _LEASES, 1200),
            "contract_export": [
                {
                    "line_id": number,
                    "file_name": f"{number // 100}.csv",
                    "line": self.export_line(),
                }
                for number in range(600)
            ],
        }
