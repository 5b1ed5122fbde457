"""Fifteen sample payments that together cover every business rule in the pipeline.

All names are fictional.
"""

from __future__ import annotations

from datetime import UTC, datetime

from tests.support.workbooks import make_payment_workbook, make_templates

RECEIVED_AT = datetime(2013, 6, 1, tzinfo=UTC)

LINES = [
    ("1", "山田太郎", "01001", "東京中央", "D1", None, "C1", "10000", None),
    ("1", "山田太郎", "01002", "大阪中央", "D2", None, "C1", "20000", None),
    ("1", "山田太郎", "01001", "東京中央", "D3", None, "C2", "5000", None),
    (
        None,
        "佐藤\N{IDEOGRAPHIC SPACE}花子",
        None,
        "さくら",
        "D1",
        None,
        "C1",
        "30000",
        None,
    ),
    ("0", "佐藤花子", "01001", "中央病院", "D1", None, "C1", "7000", None),
    (None, "鈴木一郎", "01001", "東京中央", "D1", None, "C1", "4000", None),
    ("3", "鈴木一郎", "01001", "東京中央", "D1", None, "C2", "1000", None),
    ("4", "鈴木一郎", "01002", "大阪中央", "D2", None, "C2", "2000", None),
    ("5", "田中次郎", "02002", "旧北", "D1", None, "C1", "9000", None),
    ("2", "佐藤花子", "02001", "さくら", "D2", None, "C1", "1,000", None),
    ("2", "佐藤花子", "02001", "さくら", "D1", None, None, "500", None),
    ("1234567", "高橋三郎", None, "みなと", "D1", None, "C1", "600", None),
    ("1", "山田太郎", None, None, "D1", None, "C1", "700", None),
    ("1", "山田太郎", None, "あおば", "D1", None, "C1", "800", None),
    ("1", "山田太郎", None, "東京%病院", "D1", None, "C2", "12.5", None),
]


def tables() -> dict[str, list[tuple]]:
    """Return the sample input tables. The workbooks contain the same rows as `raw_payments`."""
    return {
        "raw_payments": [
            (n, "fees.xlsx", n + 2, RECEIVED_AT, RECEIVED_AT, *line)
            for n, line in enumerate(LINES)
        ],
        "payment_workbooks": [
            ("sound.xlsx", RECEIVED_AT, make_payment_workbook(LINES[:4])),
            ("doubtful.xlsx", RECEIVED_AT, make_payment_workbook(LINES[4:])),
            ("text.xlsx", RECEIVED_AT, b"no workbook"),
        ],
        "payee_master": [
            ("P1", "000001", "山田 太郎", "ヤマダ", 0),
            ("P2", "000002", "佐藤 花子", "サトウ", None),
            ("P3", "000003", "鈴木 一郎", "スズキ", 0),
            ("P4", "000004", "鈴木 一郎", "スズキ", 0),
            ("P5", "000005", "田中 次郎", "タナカ", 20120331),
            ("P6", None, "高橋 三郎", "タカハシ", 0),
        ],
        "facility_master": [
            (1, "01", "001", "東京中央病院", None, "トウキョウ", 0),
            (2, "01", "002", "大阪中央病院", None, "オオサカ", None),
            (3, "02", "001", "さくら医院", None, "サクラ", 0),
            (4, "02", "002", "旧北病院", None, "キタ", 20120331),
            (5, "03", None, "みなと診療所", None, "ミナト", 0),
            (6, None, None, "あおば診療所", None, "アオバ", 0),
        ],
        "territory": [
            ("201305", "01001", "A1", "POS1"),
            ("201305", "01001", "A1", "POS1"),
            ("201305", "01001", "A1", "POS2"),
            ("201305", "01002", "A1", "POS3"),
            ("201305", "02001", "A1", "POS3"),
            ("201306", "01001", "A1", "POS3"),
        ],
        "staff": [
            ("201305", "A1", "POS1", "Rep One", "Area 1", "East", "K1"),
            ("201305", "A1", "POS2", "Rep Two", "Area 1", "East", "K1"),
            ("201305", "A1", "POS3", "Rep Three", "Area 1", "West", "K2"),
            ("201307", "A1", "POS1", "Rep Four", "Area 1", "East", "K1"),
        ],
        "report_templates": make_templates(),
    }
