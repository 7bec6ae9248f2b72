"""Small, synthetic edge-case versions of the input tables.

The data satisfies only the constraints that the tables guarantee. Every grouping or join key is
skewed, with one value in at least a third of the rows. Values concentrate on edge cases: nulls,
empty strings, ties, month ends, daylight-saving gaps, exact window bounds and malformed CSV lines.
"""

import random
from datetime import date, datetime, timedelta

from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS

NAMES = [
    *(
        None,
        "",
        " ",
        "Nan",
        "a",
        "b",
        "ab",
        "ba",
        "aab",
        "abb",
        "12ab3cd",
        "d'ovel-kuvex",
    ),
    *(
        "Mira Tovel",
        " MIRA TOVEL\t",
        "mira tovell",
        "mira tivel",
        "mira  tovel",
        "míra tovel",
    ),
    *(
        "\u00a0Élan ÉCOLE\u3000",
        "ヌムサシ",
        "ヌムサ",
        "中aB",
        "😀a",
        "😁a",
        "Ⅷ ⓐb",
        "back\\slash",
    ),
    *(
        'say "hi", twice',
        "two\nlines",
        "#hash",
        "note " * 400 + "x",
        "note " * 400 + "y",
    ),
]
CLUBS = [
    *["NORTH"] * 3,
    "\u00a0NORTH\t",
    "north",
    "HILL, EAST",
    "DÉSO/VAL",
    "",
    " ",
    None,
]
ZONES = [
    *(
        "Asia/Jakarta",
        "Asia/Makassar",
        "Australia/Adelaide",
        "America/Los_Angeles",
        "EST",
        "ROC",
    ),
    *("asia/jakarta", "WIB", "UTC+7", "+07:00", "PST", "", None, None),
]
SOURCES = [
    "User Sign Up",
    "Draft Transaction",
    "Lead",
    "Lead",
    "lead",
    "Lead ",
    "",
    None,
]
REWARD_TEXTS = [
    *(
        "7 days",
        "14 days",
        "0 days",
        "-3 days",
        "2.9",
        "1e3",
        "1e3 days",
        "1,000 points",
        "x.5",
    ),
    *(
        "\t45\u00a0",
        "nan",
        "1e999",
        "2147483647.5",
        "2147483648",
        "-0",
        "5.",
        "+.5e1",
        "",
        None,
    ),
]
STATUSES = [
    "Berhasil",
    "Menunggu",
    "Tidak Berhasil",
    "\u00a0BERHASIL\t",
    "Dibatalkan",
    "",
    None,
]
TIMESTAMP_STRINGS = [
    "2025-01-02",
    *(
        "2025-01-02T03:04:05Z",
        "2025-01-02 03:04:05.123456",
        " 2025-01-02T03:04:05.2+07:00 ",
    ),
    *("2025-03-09T02:30:00", "2025-03-09T02:30:00-18:00", "2025-01-02T03:04:05+18:01"),
    *(
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "2025-01-02T24:00:00",
        "2025-01-02T03:04:60",
    ),
    *(
        "2025-01-02T03:04:05.1234567",
        "2025-01-02T03:04",
        "2025-01-02Z",
        "2025-01-02+07:00",
    ),
    *("2025-01-02\n", "\t2025-01-02", "2025-1-2", "٢٠٢٥-01-02", "junk", " ", "", None),
]
TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 59, 59),
    datetime(2025, 2, 28, 17, 0),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 5, 16, 30),
    datetime(2025, 6, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 1),
    datetime(2026, 3, 1),
]
TIME_GAPS = [
    *(
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(milliseconds=626),
    ),
    *(
        timedelta(seconds=1),
        timedelta(seconds=60),
        timedelta(minutes=15),
        timedelta(minutes=30),
    ),
    *(
        timedelta(hours=1),
        timedelta(hours=24),
        timedelta(hours=168),
        timedelta(hours=720),
    ),
    timedelta(days=31),
]
FLAGS = [True, True, False, None]
# The hot-key referrer's latest snapshot is in good standing, so many referrals can pass validation.
HOT_MEMBER = {
    "id": 700,
    "user_id": "p0",
    "homeclub": "NORTH",
    "timezone_homeclub": "Asia/Jakarta",
}
# The hot-key payment is also valid. Its month-end timestamp falls in the next month in local time.
HOT_PAYMENT = {
    "transaction_status": "PAID",
    "transaction_type": "NEW",
    "transaction_at": datetime(2025, 3, 31, 20),
}


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all ten tables, keyed by table name."""
    generator = _RowGenerator(seed)
    referrals = [
        generator.referral(f"r{i}") for i in range(900)
    ] + generator.chains_and_loops()
    tables = {
        "user_referrals": generator.with_copies(referrals),
        "user_referral_statuses": [
            {"id": i, "description": text} for i, text in enumerate(STATUSES)
        ],
        "referral_rewards": [
            {"id": i, "reward_value": text} for i, text in enumerate(REWARD_TEXTS)
        ],
        "user_referral_logs": [generator.log(i) for i in range(-5, 2000)],
        "paid_transactions": generator.with_copies(
            [generator.payment(i) for i in range(700)]
        ),
        "user_logs": [generator.member(i) for i in range(700)] + [HOT_MEMBER],
        "lead_logs": [generator.lead(i * 10**16) for i in range(600)],
        "referral_updates": generator.with_copies(
            [generator.update(i) for i in range(1500)]
        ),
        "referral_reviews": [generator.staff_decision(i) for i in range(400)],
        "export_lines": [
            line for drop_id in range(14) for line in generator.drop(drop_id)
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RowGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a random id, skewed so that id 0 is the hot key."""
        uniform_key = f"{prefix}{self.randrange(cardinality)}"
        return self.choices([f"{prefix}0", uniform_key, None, ""], [40, 50, 9, 1])[0]

    def time(self) -> datetime | None:
        if self.random() < 0.06:
            return None
        return (
            self.choice(TIMESTAMPS)
            + self.choice(TIME_GAPS)
            - self.choice(TIME_GAPS[:8])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return [*rows, *self.sample(rows, 30), *[rows[1]] * (len(rows) // 2)]

    def referral(self, referral_id: str) -> dict:
        return {
            "referral_id": referral_id,
            "referral_at": self.time(),
            "referee_id": self.key("p", 500),
            "referee_name": self.choice(NAMES),
            "referee_phone": self.key(self.choice(["ph", "PH"]), 900),
            "referral_reward_id": self.choice(
                [None, 0, 1, self.randrange(len(REWARD_TEXTS) + 1)]
            ),
            "referral_source": self.choice(SOURCES),
            "referrer_id": self.key("p", 300),
            "transaction_id": self.key("t", 900),
            "updated_at": self.time(),
            "user_referral_status_id": self.choice([0, 0, 1, self.randrange(9), None]),
        }

    def chains_and_loops(self) -> list[dict]:
        """Build a deep chain, a long cycle with a tail and two short cycles linked one way."""
        edges = [
            *((f"chain{step}", f"chain{step + 1}") for step in range(40)),
            *((f"loop{step}", f"loop{(step + 1) % 16}") for step in range(16)),
            *[("p0", "chain0"), ("loop3", "tail0"), ("tail0", "tail1")],
            *[
                ("a", "b"),
                ("b", "a"),
                ("b", "bridge"),
                ("bridge", "c"),
                ("c", "d"),
                ("d", "c"),
            ],
        ]
        return [
            self.referral(f"arrow{i}")
            | {"referrer_id": src, "referee_id": dst}
            | {
                "referee_phone": f"pair{i // 2}",
                "transaction_id": f"pair{(i + 1) // 2}",
            }
            for i, (src, dst) in enumerate(edges)
        ]

    def update(self, update_id: int) -> dict:
        extracted_on = self.choice(TIMESTAMPS).date() + timedelta(
            days=self.randrange(3)
        )
        version = self.referral(self.choice(["r0", f"r{self.randrange(1000)}"]))
        return {"update_id": update_id, "extracted_on": extracted_on, **version}

    def log(self, log_id: int) -> dict:
        return {
            "id": log_id,
            "user_referral_id": self.key("r", 950),
            "source_transaction_id": self.choice([None, self.key("t", 900)]),
            "created_at": self.time(),
            "is_reward_granted": self.choice([True, *FLAGS]),
        }

    def payment(self, index: int) -> dict:
        payment = {
            "transaction_id": f"t{index}",
            "transaction_status": self.choice(
                ["PAID", "PAID", "\tpaid\u00a0", "VOID", "", None]
            ),
            "transaction_at": self.time(),
            "transaction_location": self.choice(CLUBS),
            "timezone_transaction": self.choice(ZONES),
            "transaction_type": self.choice(["NEW", "NEW", " new", "RENEWAL", None]),
        }
        return payment if index else payment | HOT_PAYMENT

    def member(self, log_id: int) -> dict:
        return {
            "id": log_id,
            "user_id": self.key("p", 280),
            "name": self.choice(NAMES),
            "phone_number": self.key("Ph", 900),
            "homeclub": self.choice(CLUBS),
            "timezone_homeclub": self.choice(ZONES),
            "membership_expired_date": self.choice(
                [None, date(2025, 3, 9), date(2029, 1, 1)]
            ),
            "is_deleted": self.choice([False, False, None, True]),
        }

    def lead(self, log_id: int) -> dict:
        return {
            "id": log_id,
            "lead_id": self.key("p", 600),
            "source_category": self.choice(["Online", "Offline", "oNLINE", "", None]),
            "created_at": self.choice(TIMESTAMP_STRINGS),
            "preferred_location": self.choice(CLUBS),
            "timezone_location": self.choice(ZONES),
            "current_status": self.choice(
                ["new", " NEW\t", "won", "FOLLOW-UP", " ", None]
            ),
        }

    def staff_decision(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "referral_id": self.key("r", 950) or "unknown",
            "reviewed_at": self.choice(TIMESTAMPS),
            "is_fraud": self.choice([True, False, False, None]),
        }

    def drop(self, drop_id: int) -> list[dict]:
        """Generate the export lines for one file drop. Drop 0 is large and has valid headers."""
        size = 15 if drop_id else 250
        records = {
            "user_referrals": [
                self.referral(f"r{self.randrange(size)}") for _ in range(size)
            ],
            "user_referral_statuses": [
                {"id": i % 6, "description": text}
                for i, text in enumerate(reversed(STATUSES))
            ],
            "referral_rewards": [
                {"id": i, "reward_value": text} for i, text in enumerate(REWARD_TEXTS)
            ],
            "user_referral_logs": [
                self.log(self.randrange(6 * size))
                | {"user_referral_id": self.key("r", size)}
                for _ in range(8 * size)
            ],
            "paid_transactions": [self.payment(i % (size - 2)) for i in range(size)],
            "user_logs": [self.member(self.randrange(size)) for _ in range(size)],
            "lead_logs": [self.lead(self.randrange(size)) for _ in range(size)],
        }
        files = {
            AUDIT_FILES[table]: self.file(table, rows, damaged=drop_id > 0)
            for table, rows in records.items()
        }
        return [
            {
                "drop_id": drop_id,
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
            }
            for name, lines in (files | {"notes.txt": ["a,b", "1,2"]}).items()
            for line_no, text in enumerate(lines, start=1)
            if text is not None
        ]

    def file(self, table: str, rows: list[dict], damaged: bool) -> list[str | None]:
        columns = self.sample(list(TABLE_SCHEMAS[table]), len(TABLE_SCHEMAS[table]))
        if damaged:
            columns = columns[self.choice([0, 0, 1]) :] + self.choice(
                [[], [], ["x, y", ""]]
            )
        if damaged and table == "user_referral_logs":
            columns += self.choice([[], ["reward_granted"], ["reward_granted_at"]])
            rows = [
                row
                | {
                    "reward_granted": self.choice(FLAGS),
                    "reward_granted_at": self.time(),
                }
                for row in rows
            ]
        header = ",".join(map(self.quote, columns))
        lines = []
        for row in rows:
            line = ",".join(self.quote(self.spell(row.get(name))) for name in columns)
            bad_lines = [
                "",
                " ",
                header,
                f"{line},",
                line[:-3],
                f'{line}"',
                f'"a"b,{line}',
            ]
            lines.append(self.choice(bad_lines) if self.random() < 0.1 else line)
        if not damaged or self.random() < 0.7:
            return [self.choice(["", "\ufeff"]) + header, *lines]
        bad_headers = (None, "", "\ufeff", f'{header}"', f'{header},"{columns[0]}"')
        return self.choice(
            [[], [header], *([bad_header, *lines] for bad_header in bad_headers)]
        )

    def spell(self, value: object) -> str:
        if value is None:
            return self.choice(["", "null", "NULL", "NA", "N/A", "NaN"])
        if isinstance(value, bool):
            return self.choice(
                ["TRUE", "1", "Yes", "true"] if value else ["n", "1.0", " yes", "0"]
            )
        if isinstance(value, int):
            edge_case = self.choice(
                [f"{value}.0", f"+{value}", f"{value}.00", " ", "#REF!", "9" * 19]
            )
            return edge_case if self.random() < 0.1 else str(value)
        if isinstance(value, date):
            text = (
                self.choice(TIMESTAMP_STRINGS)
                if self.random() < 0.15
                else value.isoformat()
            )
            return self.spell(text)
        return value.replace("\n", " ")

    def quote(self, field: str) -> str:
        if "," in field or '"' in field or self.random() < 0.05:
            return '"' + field.replace('"', '""') + '"'
        return field
