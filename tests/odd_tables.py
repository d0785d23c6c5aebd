"""Generate a small dataset of edge-case rows. All data is synthetic, including the malformed records."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BYTE_ORDER_MARK = chr(0xFEFF)
EDGE_CASE_IDS = [
    None,
    "",
    " C1",
    "C1 ",
    "c1",
    "Ç1",
    'C"1',
    "C,1",
    "C\n1",
    "C\r\n1",
    "C\\",
    "#1",
    "null",
]
EDGE_CASE_IDS += ["\uffee", "\U0001f600"]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    float("nan"),
    float("inf"),
    -float("inf"),
    0.005,
    1.015,
    -2.675,
    0.125,
    12345678901.23,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2026, 2, 25, 18),
    datetime(2026, 2, 26),
    datetime(2026, 2, 26, 6),
    datetime(2026, 2, 26, 23, 59, 59, 999999),
    datetime(2026, 2, 27),
    datetime(2025, 2, 26, 23, 59, 59),
    datetime(2025, 2, 27),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1, 0, 30),
    datetime(2025, 8, 30),
    datetime(2025, 11, 27),
    datetime(2025, 11, 28, 12),
    datetime(2025, 12, 31, 23, 59),
    datetime(1969, 12, 31, 23),
]
LABELS = ["Champions", "Loyal", "At Risk", "Potential", "Lost", "New Customers"]
EDGE_CASE_LABELS = [
    None,
    "",
    "  ",
    "TOTAL",
    "AT RISK",
    " at risk\xa0",
    "At  Risk",
    "At Ri\u017f\u212a",
    "At R\u0131sk",
    "休眠",
]
EDGE_CASE_LABELS += [
    "Lost\x1f",
    "two\nlines",
    'a "b", c',
    f"{BYTE_ORDER_MARK}Lost",
    "LOST\x85",
    "\U0001f600",
    "\uffee",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7",
    "\xa07.5",
    "7 ",
    "+3",
    "-.5",
    "5.",
    ".",
    "1e2",
    "1E-2",
    "1e",
    "1e999",
    "NaN",
    "Infinity",
]
EDGE_CASE_NUMBERS += ["1d", "0x10", "1_0", "1,204.50", "٣", "12\n", "\n12", "-0"]

SHOP_HEADER = "customer_id,order_id,purchase_date,order_value"
SHOP_EXPORTS = [
    None,
    "",
    "\n\r\n",
    SHOP_HEADER,
    f"{BYTE_ORDER_MARK}{SHOP_HEADER}\r\n\r\nC1,W1,2024-02-29,1\r\nC2,W2,2023-02-29,1\r\n,,,\r\n \r\n",
    f'\n{SHOP_HEADER},order_value\n" C1 ","W""1\r\n2",2024-01-01T01:02:03,-0.50,x\n"","","","",""\nshort\n1,2,,,5,6',
    f"{SHOP_HEADER}\nC1,W1,2024-01-01 24:00:00,1\nC1,W1,2024-1-1,1\nC1,W1,2024-01-01 10:00,1\n"
    "C1,W1,2025-03-09 02:30:00,1",
    f'{SHOP_HEADER}\nC1,W1,,+1\nC1,W1,,1.\nC1,W1,,.5\nC1,W1,,1e2\nC1,W1,, 1\nC1,W1,,"1\n"\nC1,W1,,007',
    f'{SHOP_HEADER}\nC1,W1,2024-01-01,1\nC"1,W1,2024-01-01,1\n',
    f'{SHOP_HEADER}\nC1,W1,2024-01-01,1\n"C1"x,W1,2024-01-01,1\n',
    f'{SHOP_HEADER}\nC1,W1,2024-01-01,1\nC1, "W1",2024-01-01,1\n',
    f'{SHOP_HEADER}\nC1,W1,2024-01-01,1\nC1,W1,2024-01-01,"1',
    "Customer_id,order_id,purchase_date,order_value\nC1,W1,2024-01-01,1\n",
    '"order_value",note,"customer_id",purchase_date,order_id\n3,"'
    + 'long "" note,\n' * 20_000
    + '",C9,2024-01-01,W9',
]
BRANCH_HEADER = "segment,recency,frequency,monetary"
BRANCH_LISTS = [
    None,
    "",
    BRANCH_HEADER,
    'segment,"recency',
    "segment,recency\nLost,1\n",
    "segment,recency\nLost\n",
    f"{BYTE_ORDER_MARK}{BRANCH_HEADER}\nLost,1,2,3\n",
    f"{BRANCH_HEADER}\nLost,1,2,0.1\nLoyal,1,2,0.2\nChampions,1,2,-0.3\n",
    f'{BRANCH_HEADER}\r\n\r\n \t"Lost ",\xa0"1", 2,"\n3"\r\n,,,\r\n"",x,7 ,1e1\r\nTOTAL,1,1,1',
    '\nMONETARY\xa0, Segment ,"frequency ",recency,monetary\n1,"a ""b""\nc",2,3,4\n1,"a ""b""\nc",2,3,4\n',
    f"{BRANCH_HEADER}\nLost,1,2,3\n  \n",
    f'{BRANCH_HEADER}\n"Lost" ,1,2,3\n',
    f'{BRANCH_HEADER}\nLo"st,1,2,3\nLo"st,1,2,3\n',
    f"{BRANCH_HEADER}\nLost,1,2,3,4\n",
    f"{BRANCH_HEADER}\nAt Risk,9,9,99\n",
]


def write_edge_case_tables(folder: Path, schema_folder: Path) -> None:
    """Write each edge-case table to `folder`, using the schema of the same-named table in `schema_folder`."""
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = pq.read_schema(schema_folder / f"{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )


def _generate_tables(rng: random.Random) -> dict[str, list]:
    def maybe_inject(
        edge_cases: list, default: object, probability: float = 0.15
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def sample_amount() -> float | None:
        return maybe_inject(
            EDGE_CASE_AMOUNTS, maybe_inject([9.99], rng.randrange(-2_000, 30_000) / 100)
        )

    def sample_timestamp(start: datetime, days: int) -> datetime:
        return start + timedelta(
            days=rng.randrange(days), hours=rng.choice([0, 0, 7, 19])
        )

    ledger = []
    for i, customer_id in enumerate(
        [*EDGE_CASE_IDS, *[f"C{i}" for i in range(1, 108)]]
    ):
        start, days = sample_timestamp(datetime(2024, 1, 1), 400), rng.randrange(
            30, 400
        )
        for order_index in range(1 + i * 7 % 19):
            order_id = maybe_inject([None, "", "shared"], f"T{i}-{order_index}", 0.08)
            for _ in range(rng.choice([1, 1, 2])):
                purchased_at = maybe_inject(
                    EDGE_CASE_TIMESTAMPS, sample_timestamp(start, days), 0.04
                )
                delay = timedelta(hours=maybe_inject([48, 49, 2_000, 9_000, -100], 1))
                ledger.append(
                    (
                        customer_id,
                        order_id,
                        purchased_at,
                        sample_amount(),
                        max(purchased_at or start, start) + delay,
                    )
                )
    ledger += [
        (*row[:4], row[4] + timedelta(days=rng.choice([0, 40])))
        for row in rng.sample(ledger, 80)
    ]
    ledger += [("undated", "T-u", None, 5.0, datetime(2025, 1, 1))]
    ledger += [("bare", None, datetime(2025, 1, 1), None, datetime(2026, 1, 1))]
    ledger += [
        ("walk-in", "T-w", datetime(2025, 10, 1), 0.005, datetime(2025, 10, 2))
    ] * 901
    ledger = [(*row[:4], min(row[4], datetime(2026, 3, 1))) for row in ledger]
    rng.shuffle(ledger)

    order_ids = [row[1] for row in ledger[:40] if row[1] is not None] + [
        "unknown",
        "",
        "shared",
    ]
    change_types = ["cancel", "replace", "replace", "Cancel", "void"]
    corrections = []
    for i in rng.sample(range(1_000), 70):
        change = (
            i,
            rng.choice(order_ids),
            rng.choice(change_types),
            sample_timestamp(datetime(2026, 1, 1), 2),
        )
        customer_id, _, purchased_at, *_ = rng.choice(ledger)
        corrections.append((*change, customer_id, purchased_at, sample_amount()))

    def sample_scores() -> list[int]:
        return [rng.randint(1, 5) for _ in range(3)]

    stored_scores = [
        (
            customer_id,
            rng.randrange(-5, 900),
            rng.randrange(40),
            rng.randrange(-500, 90_000) / 100,
            *sample_scores(),
        )
        for customer_id in [*EDGE_CASE_IDS[1:], *[f"C{i}" for i in range(60, 260)]]
    ]
    segment_rows = [
        (
            maybe_inject(EDGE_CASE_IDS, f"C{i}"),
            maybe_inject(EDGE_CASE_LABELS, LABELS[i % 6], 0.4),
        )
        + tuple(
            maybe_inject(EDGE_CASE_NUMBERS, f"{rng.uniform(1, 3) * 3 ** (i % 6):.2f}")
            for _ in range(3)
        )
        for i in range(500)
    ]
    return {
        "customer_transactions": ledger,
        "order_corrections": corrections + corrections[:9],
        "stored_scores": stored_scores,
        "segment_rows": segment_rows + segment_rows[:20] + [(None,) * 5],
        "transaction_files": [
            (i, f"shop{i % 5}.csv", text) for i, text in enumerate(SHOP_EXPORTS)
        ],
        "segment_files": [
            (i, f"branch{i % 6}.csv", text) for i, text in enumerate(BRANCH_LISTS)
        ][::-1],
        "segment_actions": [
            ("Potential", "Nudge / Anima", 'Say "hi", twice', " ¿Qué tal? ", "Nudge"),
            ("Champions", None, "Two\nlines", None, None),
            ("At Risk", "", "", "Llámales", "Call"),
            ("lost", "Never / Nunca", "Never", "Nunca", "Never"),
            ("", None, None, None, "Find a label"),
        ],
        "segment_rules": [
            (9, "Upside down", 4, 2, None, None, None, None),
            (-3, "Top", 5, None, 4, None, None, None),
            (2**40, "Middle", 2, 4, None, None, None, None),
            (5, "Top", None, None, None, None, 5, 5),
        ],
        "saved_centroids": [
            (7, 1.0, 1.0, 1.0),
            (3, 1.0, 1.0, 1.0),
            (-1, -1.0, -0.9, -1.1),
            (12, 0.5, -0.75, 0.25),
            (4, -0.75, 0.5, 0.25),
            (40, -9.0, -9.0, -9.0),
            (5, 0.3, 0.2, -1.2),
        ],
        **_generate_order_tables(rng, maybe_inject, sample_amount, sample_timestamp),
    }


def _generate_order_tables(
    rng: random.Random, maybe_inject, sample_amount, sample_timestamp
) -> dict[str, list]:
    def maybe_null(value: object) -> object:
        return maybe_inject([None], value, 0.03)

    return {
        "nation": [
            {"n_nationkey": i, "n_name": name}
            for i, name in enumerate(["North", "South", "Isle"])
        ],
        "customer": [
            {
                "c_custkey": i,
                "c_nationkey": 2 if i < 3 else maybe_null(rng.choice([0, 0, 1, 9])),
                "c_mktsegment": (
                    "tiny" if i < 4 else maybe_null(rng.choice(["Home", "home"]))
                ),
            }
            for i in range(110)
        ],
        "orders": [
            {
                "o_orderkey": i,
                "o_custkey": maybe_null(int(120 * rng.random() ** 2)),
                "o_orderdate": maybe_null(sample_timestamp(datetime(1999, 1, 1), 950)),
                "o_totalprice": sample_amount(),
            }
            for i in range(1_500)
        ],
        "lineitem": [
            {
                "l_orderkey": maybe_inject([5], rng.randrange(1_600), 0.3),
                "l_extendedprice": sample_amount(),
            }
            for _ in range(5_000)
        ],
        "events": [
            {
                "event_id": rng.randrange(300),
                "user_id": maybe_null(rng.randrange(-3, 40)),
                "ts": maybe_null(sample_timestamp(datetime(2024, 1, 27), 6)),
                "event_type": rng.choice(
                    ["purchase", "purchase", "Purchase", "view", None]
                ),
                "value": sample_amount(),
            }
            for _ in range(400)
        ],
    }
