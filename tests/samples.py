"""Sample input rows for tests. All data is synthetic, including the deliberately malformed strings."""

import random
from datetime import date, timedelta

from tests.support import utc_timestamp, money, txn

ACCOUNTS = [
    ("A1", "North", "Retail", "2020-01-01"),
    ("A2", "South", "Retail", "2024-01-01"),
    ("A3", None, None, "soon"),
]
MERCHANTS = [(1, "Corner Shop", "Food"), (2, "Pump House", "Fuel")]

# Twelve rows that can be checked by hand. With a 10% year share threshold, the calendar covers 2023 and 2024.
EDGE_SHARE = 0.10
EDGE_FEED = [
    txn("T01", "A1", 1, "2023-01-15", 100),
    txn("T02", "A1", 1, "2023-02-28", 50),
    txn("T03", "A2", 2, "2023-12-31", 40),
    txn("T04", "A1", 1, "2024-01-15", 200),
    txn("T05", "A1", 1, "2024-01-15", 30, refund=True),
    txn("T06", "A2", 2, "2024-02-29", -20, refund=True),
    txn("T07", "A2", 2, "2024-04-01", -10),
    txn("T08", "A1", 999, "2024-04-02", 60),
    txn("T09", "AX", 1, "2024-04-03", 70),
    txn("T10", "A3", 2, "junk", 5),
    txn("T11", "AX", 999, "2099-01-01", -1),
    txn("T12", "A3", 1, "2024-04-03", 0),
]

_LABELS = [
    "North",
    "north ",
    "NORTH",
    "Süd",
    "Süd",
    "Sud",
    "a  b",
    "a b",
    "",
    "  ",
    None,
    "*",
    "x=y",
    "L" * 90,
]
_LISTED = ["A1", "A2", "a1", " A1", "", "Ä", "Ａ", "\U0001d400", "A" * 21]
_MERCHANT_IDS = [1, 2, 3, 4, -5, 999, 1000, 2**31, 2**63 - 1]
_VALID_DATES = [
    "2021-01-31",
    "2021-02-28",
    "2021-03-31",
    "2021-12-31",
    "2023-02-28",
    "2023-12-31",
]
_VALID_DATES += [
    "2024-01-01",
    "2024-01-08",
    "2024-01-16",
    "2024-01-28",
    "2024-02-28",
    "2024-02-29",
    "2024-03-31",
]
_INVALID_DATES = [
    None,
    "",
    "2024",
    "2024-1-5",
    "2023-02-29",
    " 2024-01-01",
    "2024-01-01\n",
    "0000-01-01",
    "29/02/2024",
]
_INVALID_DATES += [
    "2024/13/01",
    "20240229",
    "2024-01-01T23:59:59",
    "2024-01-01 24:00:00",
    "２０２４-01-01",
]
_AMOUNTS = [10, 10, 10, -10, 0, None, "0.01", "25.50", "9999999999999999.99"]
_CSV_FIELDS = [
    ["T1", '"T,1"', "", '""', 'T"1', " T1"],
    ["A1", "", '"a\\"', '"x""y"', "line\nbreak"],
    ["7", "-7", '"7"', "", "+7", "7.0", "9" * 18, "9" * 19, "7\n"],
    ["2024-01-01", "junk", ""],
    [
        "1",
        "-1.5",
        "1.50",
        "",
        "1.505",
        ".5",
        "1e3",
        '"1,204.50"',
        "9" * 16 + ".99",
        "9" * 17,
    ],
    ["true", "FALSE", "1", "0", "", "yes", "false,extra", '"True"'],
]


def generate_edge_case_tables(num_rows=900, seed=11):
    """Generate all input tables with nulls, ties, duplicates and extreme values; one repeated row is a third of the feed."""
    choice = random.Random(seed).choice
    timestamps = [
        utc_timestamp("2020-12-30") + timedelta(days=97 * n, hours=6 * (n % 4))
        for n in range(14)
    ]
    timestamps += [
        utc_timestamp("2024-02-01"),
        utc_timestamp("2024-01-15 23:59:59.999999"),
    ]

    def random_txn_fields():
        account = choice([*_LISTED, *_LISTED, None, "LATE", "NOBODY"])
        merchant = choice([*_MERCHANT_IDS, *_MERCHANT_IDS, None, 0, 50, 70, 80, 90])
        day = choice(_VALID_DATES * 5 + _INVALID_DATES)
        return (
            account,
            merchant,
            day,
            money(choice(_AMOUNTS)),
            choice([False, False, False, True, None]),
        )

    def random_txn_id():
        return choice([f"T{n}" for n in range(num_rows // 2)] + ["T" * 21, "", " "])

    def random_labels():
        return choice(
            [None, [], [None], [choice(_LABELS)], [choice(_LABELS) for _ in range(9)]]
        )

    def random_date_bound():
        return choice(
            [None, None, date(2021, 2, 28), date(2024, 1, 16), date(2199, 1, 1)]
        )

    feed = [
        (random_txn_id(), *random_txn_fields(), choice(timestamps))
        for _ in range(2 * num_rows // 3)
    ]
    feed += [txn("HOT")] * (num_rows // 3)
    feed += [
        txn(f"S{day}", day=day)
        for day in ("0001-01-01", "1582-10-10", "2022-06-01", "9999-12-31")
    ]
    corrections = [
        (
            n,
            choice([random_txn_id(), "T1", f"NEW{n % 9}"]),
            *random_txn_fields(),
            choice([False, False, True, None]),
            choice(timestamps),
        )
        for n in range(num_rows // 5)
    ]
    updated_account_ids = ["A1", "A1", "a1", "LATE", "EARLY"]
    updates = [
        (
            n,
            choice(updated_account_ids),
            choice(_LABELS[9:12]),
            choice([None, "S"]),
            choice([*_VALID_DATES, None]),
            choice(timestamps),
        )
        for n in range(num_rows // 8)
    ]
    csv_lines = [
        ",".join(choice(candidates[: choice([2, 9])]) for candidates in _CSV_FIELDS)
        for _ in range(num_rows)
    ]
    csv_lines += [
        None,
        "",
        "transaction_id,x",
        '"transaction_id",a,1,d,1,1',
        "T1,A1",
        ",,,,,",
    ]
    successor_chain = [(n, n + 1) for n in range(50, 68)] + [(68, 1), (1, 2)]
    return {
        "txn_feed": feed,
        "accounts": [
            (
                account_id,
                choice(_LABELS),
                choice(_LABELS),
                choice(_VALID_DATES[:6] + ["", None]),
            )
            for account_id in _LISTED
        ]
        + [(f"U{n}", label, label, None) for n, label in enumerate(_LABELS)],
        "merchants": [
            (merchant_id, choice(['Q "&", Co', None, "N" * 1200]), choice(_LABELS))
            for merchant_id in _MERCHANT_IDS
        ],
        "txn_corrections": corrections + corrections[:20],
        "account_updates": updates + updates[:20],
        "merchant_successors": [
            *successor_chain,
            (70, 71),
            (71, 72),
            (72, 71),
            (80, 80),
            (90, 91),
            (91, None),
        ],
        "txn_csv_lines": [(n, "branch.csv", line) for n, line in enumerate(csv_lines)],
        "refresh_runs": list(
            enumerate(
                [
                    utc_timestamp("2019-01-01"),
                    *timestamps[11:0:-1],
                    *timestamps[3:5],
                    utc_timestamp("2024-02-01"),
                ]
            )
        ),
        "report_filters": [
            (
                n,
                random_labels(),
                random_labels(),
                random_labels(),
                random_date_bound(),
                random_date_bound(),
                choice([None, True, False]),
            )
            for n in range(60)
        ],
    }
