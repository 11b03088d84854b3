"""Generate dispatch tables that have unique keys but are otherwise full of edge cases.

All data is synthetic, including the deliberately corrupted export lines. Values are sampled from small pools
to produce many ties, duplicates and hot keys.
"""

import math
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from tests.builders import format_export_line, write_tables

NULL_LIKE_VALUES = [None, "", " ", "NULL", r"\N"]
EDGE_CASE_STRINGS = [
    *NULL_LIKE_VALUES,
    'say "hi", ok',
    "back\\",
    "two\r\nlines",
    "cr\ronly",
    " padded ",
    "Żółć 😀",
    "#1",
]
DRIVERS = ["POOL"] * 6 + [
    "D0000001",
    "D0000002",
    "D0000003",
    "D7",
    "d7",
    "D7 ",
    "",
    "É",
    None,
]
TRACTORS = {
    "T1": "570",
    "T2": "571",
    "T3": "581",
    "t1": "570 ",
    "T1 ": "0571",
    "T4": None,
    "UNKNOWN": "580",
}
CITY_NAMES = [
    "Alton",
    "ALTON",
    "Alton ",
    "Altón",
    "Aton",
    "Alten",
    "Bexley",
    "Bexly",
    "",
    "B",
    "Corby",
    None,
]

# Dates in and around each week that a job audits by default, plus two sentinel values meaning "no date".
DAYS = [
    *(
        "2023-12-30",
        "2023-12-31",
        "2024-01-06",
        "2024-01-07",
        "2024-01-13",
        "2024-01-14",
        "2024-01-17",
    ),
    *(
        "2024-01-20",
        "2024-01-21",
        "2024-02-25",
        "2024-02-29",
        "2024-03-10",
        "2024-03-11",
        "1950-01-01",
    ),
    *("2049-12-31", "2024-02-04", "2024-02-10"),
]
EXPORTED_DAYS = ["2024-03-16", "2024-03-17", "2024-03-19", "2024-03-23"]
TIMES = [
    "00:00",
    "02:30",
    "02:30",
    "08:00",
    "08:00:59.5",
    "13:15",
    "17:45",
    "23:59:59.997",
]
BAD_FIELDS = [
    "+5",
    "1.0",
    " 7",
    "٣",
    "99999999999999999999",
    "2147483648",
    "2024-02-30 00:00:00.000",
    "a|b",
    "",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def seldom_null(self, value: object) -> object:
        return None if self.random.random() < 0.04 else value

    def city_code(self) -> int | None:
        return self.seldom_null(self.pick([1, 1, 2, 3, self.random.randrange(45)]))

    def after(self, start: datetime, hour_offsets: list[float]) -> datetime | None:
        return self.seldom_null(start + timedelta(hours=self.pick(hour_offsets)))

    def time(self, days: list[str]) -> datetime:
        return datetime.fromisoformat(f"{self.pick(days)} {self.pick(TIMES)}")

    def leg(self, number: int, days: list[str]) -> dict:
        start = self.time(days)
        site_columns = ("cmp_id_start", "cmp_id_rstart", "cmp_id_rend", "cmp_id_end")
        return {
            "lgh_number": number,
            "mov_number": self.seldom_null(
                self.pick([7, *self.random.sample(range(900), 6)])
            ),
            "ord_hdrnumber": self.seldom_null(
                self.pick([0, 7, *self.random.sample(range(-5, 420), 6)])
            ),
            "lgh_driver1": self.pick(DRIVERS),
            "lgh_tractor": self.pick(
                ["T1"] * 12 + ["T2", "T3"] * 3 + [*TRACTORS, "T0", None]
            ),
            "lgh_primary_trailer": self.pick(
                ["R1", "R1", "R2", "r1", "UNKNOWN", "", None]
            ),
            "lgh_startdate": self.seldom_null(start),
            "lgh_rstartdate": self.after(start, [0, 0.25]),
            "lgh_renddate": self.after(start, [1, 2.5]),
            "lgh_enddate": self.pick(
                [self.after(start, [-1, 0, 2.5, 5.5, 40])] * 9
                + [datetime(2049, 12, 31)]
            ),
            "lgh_startcity": self.city_code(),
            "lgh_endcity": self.city_code(),
            **{
                column: self.pick(["S1", "S2", "S3", "UNKNOWN", None])
                for column in site_columns
            },
            "lgh_miles": self.pick([None, -20, 0, 100, 101, 250, 2**31 - 1]),
            "lgh_outstatus": self.pick(["CMP"] * 20 + ["cmp", "CMP ", "STD", None]),
            "lgh_updatedby": self.pick(EDGE_CASE_STRINGS),
            "lgh_updatedon": self.after(start, [0, 3, 24, 72, 216, 240, 400]),
        }

    def legs(self) -> list[dict]:
        legs = [self.leg(number, DAYS) for number in range(-3, 600)]
        duplicates = self.random.choices(legs[:25], k=40)
        return legs + [
            {**original, "lgh_number": 600 + index}
            for index, original in enumerate(duplicates)
        ]

    def changes(self) -> list[dict]:
        changes = []
        for change_id in range(300):
            leg = self.leg(
                self.pick([5, self.random.randrange(60), self.random.randrange(700)]),
                DAYS[5:9],
            )
            changed_at = datetime(2024, 1, 14) + timedelta(
                hours=12 * self.random.randrange(26)
            )
            operation = self.pick("IUUUDd")
            metadata = {
                "change_id": change_id,
                "change_op": operation,
                "changed_at": self.pick(
                    [changed_at] * 9 + [datetime(2024, 3, 10, 2, 30)]
                ),
            }
            changes.append(
                {
                    **metadata,
                    **({"lgh_number": leg["lgh_number"]} if operation == "D" else leg),
                }
            )
        changes += self.random.choices(changes, k=40)
        return self.random.sample(changes, len(changes))

    def line(self) -> str | None:
        leg = self.leg(
            self.pick([650, *self.random.sample(range(500, 800), 4)]), EXPORTED_DAYS
        )
        corrupted_leg = {
            **leg,
            **{
                column: self.pick(BAD_FIELDS)
                for column in self.random.sample(list(leg), 2)
            },
        }
        header = format_export_line({column: column for column in leg})
        invalid_line = self.pick(
            [None, "", "  ", "\t", "junk", header, format_export_line(leg) + "\n"]
        )
        return self.pick(
            [format_export_line(leg)] * 6
            + [format_export_line(corrupted_leg)] * 2
            + [invalid_line]
        )

    def order(self, number: int) -> tuple:
        customer = self.pick(["ACME", "acme", None])
        stop_count = self.pick([2, 3, None])
        return (
            number,
            customer,
            stop_count,
            self.pick(EDGE_CASE_STRINGS),
            self.city_code(),
            self.city_code(),
        )

    def rate(self, rate_id: int) -> tuple:
        date_range = self.seldom_null(self.time(DAYS)), self.seldom_null(
            self.time(DAYS)
        )
        return (
            rate_id,
            self.pick(DRIVERS),
            *date_range,
            self.pick([0.5, 0.6, 0.75, 1.0, 0.0, -0.5, None, math.nan]),
        )

    def cities(self) -> list[tuple]:
        offsets = [0.0, 0.06, 0.125, 0.13, -0.1, 0.2]
        valid_cities = [
            (1, "Alton", "GA", 32.0, -84.0),
            (2, "Bexley", "SC", 34.0, -81.0),
            (3, "Corby", "NC", 36.0, -80.0),
        ]
        return valid_cities + [
            (
                code,
                self.pick(CITY_NAMES),
                self.pick(["GA", "GA", "GA", "ga", "GA ", None]),
                self.pick([32 + offset for offset in offsets * 3] + [None, math.nan]),
                self.pick([-84 + offset for offset in offsets * 3] + [None, math.inf]),
            )
            for code in (0, *range(4, 40))
        ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    """Generate all edge-case tables and write them to ``folder``."""
    generator = _EdgeCaseGenerator(seed)
    pick, cities = generator.pick, generator.cities()
    labels = sorted(
        {
            f"{name}, {state}"
            for _, name, state, *_ in cities
            if name is not None and state
        }
    )
    distances = [None, 0.0, -5.0, 12.5, 80.0, 150.0, 333.3, 900.0]
    return write_tables(
        folder,
        legheader=generator.legs(),
        leg_changes=generator.changes(),
        leg_extract=[
            (line_id, f"night-{line_id // 90}.txt", generator.line())
            for line_id in range(400)
        ],
        orderheader=[generator.order(number) for number in range(-3, 380)],
        tractorprofile=list(TRACTORS.items()),
        manpowerprofile=[
            ("POOL", "M1"),
            ("D7", "M2"),
            ("d7", None),
            ("", ""),
            ("D0000001", "M2"),
        ],
        city=cities,
        lane_miles=[
            (*lane, pick(distances))
            for lane in product(labels, labels)
            if generator.random.random() < 0.5
        ],
        pay_rates=[generator.rate(rate_id) for rate_id in range(120)],
    )
