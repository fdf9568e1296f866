"""Generate a small, synthetic shop dataset that is dense in edge cases.

Keys are skewed: one hot key of each kind gets a third of the rows. Timestamps lie on a coarse grid,
so they tie and land exactly on boundaries or one microsecond off. Nullable columns include nulls.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

MICROSECOND = timedelta(microseconds=1)

# Events cluster around month and week boundaries and New York's daylight saving transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 28, 22),
    datetime(2024, 1, 31, 22),
    datetime(2024, 2, 4, 22),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 3, 0),
    datetime(2024, 3, 10, 0),
    datetime(2024, 3, 19, 22),
]
BAD_CLOCK_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 50),
    datetime(2000, 10, 29, 1, 30),
    datetime(9999, 12, 31, 23, 59),
]
DELAYS = [timedelta(0)] * 8 + [
    timedelta(minutes=40),
    timedelta(hours=2),
    timedelta(hours=2) + MICROSECOND,
    -timedelta(minutes=5),
    -timedelta(minutes=5) - MICROSECOND,
    timedelta(days=7),
    timedelta(days=7) + MICROSECOND,
]
EVENT_TYPES = (
    ["view", "purchase", "visit"] * 3 + ["cart", "search"] * 2 + ["error", "View", ""]
)
TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "a,b",
    'say "hi"',
    "back\\",
    "a\nb",
    "a\r\nb",
    "é",
    "e\u0301",
    "🌿",
]
CLIENTS = [{"platform": "web", "version": 4}, {"version": "4.1"}, "web", []]
TERMS = [
    "shoes",
    " Shoes",
    "red  shoes ",
    "RED SHOES",
    "École",
    "école",
    "  ",
    "ｚ",
    "🌿",
    "a\tb",
    7,
]
MALFORMED_PROPS = [
    "",
    "[]",
    "7",
    "null",
    '{"term":"cut',
    '{"campaign":"a"} x',
    '{"term":"a"}{}',
]
SPECIAL_FLOATS = [None, float("nan"), float("inf"), float("-inf")]


class _ShopDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def key(self, n_keys: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(2, n_keys)

    def time(self) -> datetime:
        grid_time = self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            minutes=15 * self.randrange(16)
        )
        return grid_time + self.choice([0, 0, 0, 0, 1, -1]) * MICROSECOND

    def money(self) -> Decimal:
        return Decimal(self.choice([0, -50, -12500, 1999, 5000, 12500, 25000])).scaleb(
            -2
        )

    def number(self, *choices: float) -> float | None:
        return self.choice(SPECIAL_FLOATS if self.random() < 0.1 else choices)

    def profile(self) -> list:
        values = [self.choice(TEXTS), self.choice(TEXTS), self.choice(["de", "DE"])]
        return [self.maybe(value) for value in [*values, self.choice(["free", "pro"])]]

    def props(self) -> str:
        if self.random() < 0.15:
            return self.choice(MALFORMED_PROPS)
        fields = {
            "client": self.choice(CLIENTS),
            "campaign": self.choice(
                ["mail", "Mail", "späť", "", None, 1, {"campaign": "inner"}]
            ),
            "term": self.choice(TERMS),
            "latency_ms": self.choice(
                [12, -3, 12.0, 1e30, "12", 2**63 - 1, 2**63, True]
            ),
            "flags": self.choice([[], ["a", None, [1]], "a", {}]),
        }
        sampled_fields = self.sample(
            sorted(fields.items()), self.randint(2, len(fields))
        )
        return json.dumps(dict(sampled_fields), ensure_ascii=self.random() < 0.5)

    def with_copies(self, rows: list) -> list:
        """Return the rows shuffled, with random duplicates and many copies of the first row."""
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def activity(self, event_id: int) -> tuple:
        event_time = self.time()
        received_time = event_time + self.choice(DELAYS)
        nullable_values = [
            self.choice(BAD_CLOCK_TIMESTAMPS) if self.random() < 0.03 else event_time,
            self.key(24),
            self.key(300),
            self.choice(EVENT_TYPES),
            self.key(14),
            f"R{self.key(30)}",
            self.money(),
            self.props(),
        ]
        return (event_id, received_time, *map(self.maybe, nullable_values))

    def payment_line(self) -> str:
        fields = [
            self.choice([f"P{self.key(40)}"] * 9 + ["", "payment_ref"]),
            self.choice([f"R{self.key(36)}"] * 9 + [""]),
            self.choice(
                ["2024-03-10 02:30:00", "2024-02-29 23:59:59"] * 8
                + [
                    "2023-02-29 10:00:00",
                    "2024-01-01 24:00:00",
                    "2024-01-01T10:00:00",
                    "2024-1-1",
                ]
            ),
            self.choice(
                [str(self.money())] * 16
                + ["7", "1.5", "1.", "1e3", "+1", "١٢", "1.234"]
            ),
            self.choice(TEXTS),
        ]
        padded = [self.choice(["{}", " {} "]).format(field) for field in fields]
        return ",".join(padded[: self.choice([5] * 9 + [4, 0])])

    def order(self, order_key: int) -> tuple:
        order_date = datetime(1996, 12, 1) + timedelta(
            days=self.choice([0, 1, 31, 89, 90, 91, 400])
        )
        nullable_values = [
            self.key(12),
            self.choice("OF"),
            self.number(10.0, 20.5, 20.5, 999.99, -3.25),
            order_date + timedelta(hours=self.choice([0, 0, 23])),
            self.choice(["1-URGENT", "5-LOW"]),
        ]
        return (order_key, *map(self.maybe, nullable_values))

    def line(self) -> tuple:
        nullable_values = [
            self.key(9),
            self.key(9),
            self.randint(1, 3),
            self.number(1.0, 23.5, 24.0),
            self.number(round(self.uniform(-10, 900), 2), 1.005, 2.675, -0.125, 1e10),
            self.number(0.0, 0.05, 0.1, 0.045, 99.995),
            self.number(0.0, 0.08),
            self.choice(["R", "R", "r", "N"]),
            self.choice("OF"),
            self.choice([datetime(1997, 1, 1), datetime(1998, 1, 1)])
            - self.choice([0, 1]) * MICROSECOND,
        ]
        return (self.key(170), *map(self.maybe, nullable_values))


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    gen = _ShopDataGenerator(seed)
    maybe, key, time = gen.maybe, gen.key, gen.time
    accounts = [
        (i, maybe(time()), *gen.profile(), maybe(key(26))) for i in range(1, 21)
    ]
    accounts += [(31, None, *gen.profile(), 32), (32, None, *gen.profile(), 31)]
    account_updates = [
        (i, key(24), gen.choice("IUUUDd"), time(), time(), *gen.profile())
        for i in range(150)
    ]
    account_mirror = [(maybe(row[0]), *map(maybe, row[2:6])) for row in accounts[3:]]
    categories = [(i, maybe(key(14)), maybe(gen.choice(TEXTS))) for i in range(1, 11)]
    categories += [(11, 11, "its own parent"), (12, None, "root")]
    products = [
        (i, maybe(key(14)), "title", maybe(gen.money())) for i in [*range(1, 13), 99]
    ]
    promotions = [
        (i, key(16), time(), gen.choice([time(), time(), None])) for i in range(40)
    ]
    return {
        "region": [(0, "NORTH"), (1, "SOUTH")],
        "nation": [(0, "A", 0), (1, "B", 1), (2, "C", 1), (3, "D", 9)],
        "customer": [(i, None, maybe(gen.randrange(5))) for i in range(1, 11)],
        "orders": [gen.order(i) for i in range(1, 151)],
        "lineitem": gen.with_copies([gen.line() for _ in range(300)]),
        "activity_log": gen.with_copies([gen.activity(i) for i in range(900)]),
        "accounts": accounts,
        "account_updates": gen.with_copies(account_updates),
        "account_mirror": gen.with_copies(account_mirror),
        "products": products,
        "categories": categories,
        "price_ticks": [(i, key(12), time(), maybe(gen.money())) for i in range(150)],
        "promotions": promotions,
        "payment_lines": [
            (i, "settle.txt", maybe(gen.payment_line())) for i in range(200)
        ],
    }
