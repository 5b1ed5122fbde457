"""Generate random tables from a small pool of edge-case values to force all kinds of collisions.

All names and deliberately corrupted cells are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from random import Random

from tests.support.workbooks import make_payment_workbook, make_templates

_IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
_EDGE_CASE_NAMES = [
    " ",
    _IDEOGRAPHIC_SPACE,
    "%",
    "_",
    "%_%",
    "\\",
    "a.b",
    "(x",
    "=1+1",
    "<&>",
    "山\t田",
    "x\ny",
    "ｚ",
]
_NUMBERS = [
    "0",
    "-300",
    "+7",
    " 12\t",
    "007",
    "5.0",
    "1,000",
    "１２",
    "2147483648",
    "9" * 20,
    " ",
]
_MONTHS = [
    "201211",
    "201212",
    "201304",
    "201305",
    "201305",
    "201308",
    "201313",
    "201305 ",
]
_KINDS = ["insert", "INSERT", "update", "Update", "update", "delete", "update ", "hold"]
_START = datetime(2012, 10, 31, 23, tzinfo=UTC)


class _RandomDataGenerator(Random):
    def gappy(self, value):
        """Return the value, occasionally replaced by null (null or empty for strings)."""
        missing_values = [None, ""] if isinstance(value, str) else [None]
        return self.choice(missing_values) if self.random() < 0.14 else value

    def pick(self, values):
        return self.gappy(self.choice(values))

    def name(self, extra_chars: str = f" {_IDEOGRAPHIC_SPACE}"):
        if self.random() < 0.1:
            return self.pick(_EDGE_CASE_NAMES)
        return self.gappy(
            "".join(self.choices("山田𠮷川ｱ" * 2 + extra_chars, k=self.randint(2, 3)))
        )

    def time(self) -> datetime:
        days = self.choice([0, 3, 30, 31, 170, 200])
        return _START + timedelta(days=days, hours=self.randint(0, 1))

    def deleted_on(self):
        return self.choice([0, 0, 0, None, None, 20991231])

    def facility_code(self):
        return self.gappy(f"{self.randint(0, 2)}{self.randint(0, 8)}")

    def cells(self) -> tuple:
        amount = self.choice(["1000"] * 6 + ["2000"] * 5 + ["90000"] + _NUMBERS)
        return (
            self.gappy(str(self.randint(0, 34)).zfill(self.choice([1, 1, 6, 6, 7]))),
            self.name(),
            self.facility_code(),
            self.name("%_"),
            self.pick(["外科", "内科", "𠮷科", "ｚ科"]),
            self.pick(["教授", "医長"]),
            self.pick(["talk", "talk", "talk ", "refund"]),
            self.gappy(amount),
            self.pick(["1"] * 20 + _NUMBERS),
        )

    def payee(self) -> tuple:
        payee_id = f"P{self.randint(1, 60)}"
        code = f"{self.randint(0, 30):06d}"
        kana = self.pick(["ア イ", "アイ", " "])
        return (
            self.gappy(payee_id),
            self.gappy(code),
            self.name(),
            kana,
            self.deleted_on(),
        )

    def facility(self) -> tuple:
        code_parts = self.pick("012"), self.pick("01234567")
        name = self.gappy(
            (self.name() or "") + self.choice(["", "病院", "総合病院医療センター"])
        )
        return (
            self.pick(range(30)),
            *code_parts,
            name,
            self.name(),
            self.name(),
            self.deleted_on(),
        )

    def post(self) -> tuple:
        return self.pick(["A", "B"]), self.pick(["P1", "P2", "P3", "P4"])

    def labels(self) -> tuple:
        choices = (
            ["Rep One", "vacant"],
            ["Area 1", f"Area{_IDEOGRAPHIC_SPACE}2"],
            ["East"],
            ["K1", "K/2"],
        )
        return tuple(map(self.pick, choices))

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables deterministically from the seed."""
    rng = _RandomDataGenerator(seed)
    submissions = [
        (f"f{n % 9}.xlsx", rng.gappy(rng.time()), rng.time()) for n in range(14)
    ]
    payments = rng.with_repeats(
        [(*rng.choice(submissions), *rng.cells()) for _ in range(1000)]
    )

    def make_correction(change_id: int) -> tuple:
        kind_and_row_id = rng.pick(_KINDS), rng.pick(
            range(len(payments) - 60, len(payments) + 10)
        )
        urgent = rng.pick(["true", " TRUE\t", "yes", "1"])
        return change_id, rng.time(), *kind_and_row_id, urgent, *rng.cells()

    def make_review(review_id: int) -> tuple:
        names = rng.name(), rng.name()
        entity = rng.choice(["payee", "facility"])
        return review_id, rng.time(), entity, *names, rng.pick([True, False])

    tables_allowing_duplicates = {
        "payee_master": [rng.payee() for _ in range(50)],
        "facility_master": [rng.facility() for _ in range(40)],
        "territory": [
            (rng.pick(_MONTHS), rng.facility_code(), *rng.post()) for _ in range(300)
        ],
        "staff": [
            (rng.pick(_MONTHS[1:]), *rng.post(), *rng.labels()) for _ in range(60)
        ],
        "payment_corrections": [make_correction(n) for n in range(160)],
        "facility_edits": [(n, rng.time(), *rng.facility()) for n in range(25)],
        "match_reviews": [make_review(n) for n in range(60)],
    }
    return {
        "raw_payments": [
            (n, file, 2 + n % 50, *rest) for n, (file, *rest) in enumerate(payments)
        ],
        "payment_workbooks": [
            (
                f"w{n}.xlsx",
                rng.time(),
                make_payment_workbook([rng.cells() for _ in range(n % 9)]),
            )
            for n in range(60)
        ],
        "report_templates": make_templates(),
        **{
            name: rng.with_repeats(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
    }
