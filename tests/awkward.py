"""Small synthetic edge-case tables with many ties, nulls, duplicates and out-of-range values."""

import math
import random
import unicodedata
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cardlens.sources import tables

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(table, path, rows):
    """Write dictionaries to one Parquet file with the table's schema; missing keys become null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def transactions(dice):
    """Build skewed transactions: one customer has a third of the rows, and one purchase is duplicated 50 times."""
    customers = (
        ["house"] * 22
        + [f"C{i:03d}" for i in range(40)]
        + ["", "c001", "Ａ", "\U0001f600", None]
    )
    categories = [
        "식비",
        "쇼핑",
        "여행",
        "기타",
        " 식비",
        unicodedata.normalize("NFD", "식비"),
        "",
        'a"b\nc',
        None,
    ]
    rows = []
    for tx_id in range(330):
        day = date(2024, 10, 20) + timedelta(
            days=dice.choice([0, 0, 7, 30, 31, 60, 72, 80])
        )
        rows.append(
            {
                "tx_id": tx_id,
                "customer_id": dice.choice(customers),
                "amount": dice.choice(
                    [100.0, 100.0, 205.0, 0.0, -100.0, 900_000.0, 9_000_000.0, None]
                ),
                "category": dice.choice(categories),
                "tx_date": dice.choice([day] * 12 + [None]),
                "merchant_city": dice.choice(["north", "North", "", None]),
                "posted_at": datetime.combine(day, datetime.min.time())
                + timedelta(days=dice.choice([0, 0, 45])),
            }
        )
    refunded = [
        {**rows[0], "tx_id": 900 + sign, "customer_id": "even", "amount": 50.0 * sign}
        for sign in (1, -1)
    ]
    base_row = {**rows[0], "amount": 500_000.0, "tx_date": date(2024, 12, 10)}
    frequent = [
        {**base_row, "tx_id": 1000 + i, "customer_id": f"C{50 + i % 3 // 2:03d}"}
        for i in range(45)
    ]
    dormant = [
        {
            **base_row,
            "tx_id": -i,
            "customer_id": f"C{i:03d}",
            "tx_date": date(2024, 6, 1),
        }
        for i in (60, 61)
    ]
    return rows + refunded + frequent + dormant + rows[:20] + [rows[3]] * 50


def members(dice):
    """Build members whose string values include two that sort differently in UTF-16 and code point order."""

    def sample_with_edge_cases(typical_value, *edge_cases):
        return typical_value if dice.random() < 0.9 else dice.choice(edge_cases)

    return [
        {
            "customer_id": customer_id,
            "age": sample_with_edge_cases(dice.randint(20, 70), 0, 120, None),
            "gender": sample_with_edge_cases(dice.choice("FM"), "f", "", None),
            "tenure": dice.choice(
                [-1, 0, 1, 12, 13, 24, 48, 49, 72, 73, 2**31 - 1, None]
            ),
            "card_type": dice.choice(
                ["일반", "골드", "", "Ａ", "\U0001f600", "it's", None]
            ),
            "credit_limit": sample_with_edge_cases(
                dice.randint(1, 30) * 10**6, 0, None
            ),
            "monthly_spend": sample_with_edge_cases(dice.randint(0, 900_000), None),
            "utilization_rate": sample_with_edge_cases(dice.random(), NAN, 1.3, None),
            "num_products": dice.randint(1, 4),
            "cs_contacts": sample_with_edge_cases(dice.randint(0, 5), 41, None),
            "online_banking": dice.randint(0, 1),
            "auto_pay": sample_with_edge_cases(dice.randint(0, 1), 2, None),
            "churned": sample_with_edge_cases(dice.choice([0, 0, 1]), 9, None),
        }
        for customer_id in [f"C{i:03d}" for i in range(3, 120)]
        + ["", "Ａ", "\U0001f600", "even"]
    ]


def authorizations(dice):
    """Build authorizations, including retries that have identical values but new IDs."""
    rows = []
    for _ in range(160):
        label = dice.choice([0] * 8 + [1, 1, 2, -1, None])
        row = {
            name: round(dice.gauss(-3 if label == 1 else 0, 1), 3)
            for name in tables.COMPONENT_COLUMNS
        }
        row["v28"] = 0.1
        row[dice.choice(["v1", "v17"] + ["unused"] * 25)] = dice.choice(
            [NAN, INF, -INF, None]
        )
        row["amount"] = dice.choice(
            [0.0, 9.99, 9.99, 250.5, 31.4] * 4 + [-0.5, -1.0, -7.0, NAN, INF, None]
        )
        row["time_s"] = dice.choice(
            [0.0, 3599.9, 3600.0, 86399.0, 86400.0] * 4 + [-12.5, NAN, -INF, None]
        )
        rows.append({**row, "is_fraud": label})
    retried = {
        **dict.fromkeys(tables.COMPONENT_COLUMNS, -2.0),
        "v28": 0.1,
        "amount": 5.0,
        "time_s": 7.0,
        "is_fraud": 1,
    }
    return [
        {**row, "auth_id": 7 * i - 100} for i, row in enumerate(rows + [retried] * 8)
    ]


def applicants(dice):
    """Build applicants where the lowest credit limit spans several deciles and the highest always defaults."""
    rows = []
    for i in range(150):
        limit = dice.choice(
            [-1] * 6
            + [
                0,
                50_000,
                50_000,
                100_000,
                100_001,
                500_000,
                800_000,
                900_000,
                900_000,
                None,
            ]
        )
        rows.append(
            {
                "applicant_id": 3 * i,
                "limit_bal": limit,
                "sex": 1,
                "education": dice.choice([0, 1, 2, 3, 4, 6, None]),
                "marriage": dice.randint(0, 2),
                "age": dice.randint(21, 74),
                **{
                    name: dice.choice([-2, -1, 0, 1, 3] * 8 + [None])
                    for name in tables.STATUS_COLUMNS
                },
                **{
                    name: -1 if i % 25 == 0 else dice.randint(-50, 900)
                    for name in tables.BILL_COLUMNS
                },
                **{
                    name: dice.choice([0, 10, 700] * 12 + [None])
                    for name in tables.PAYMENT_COLUMNS
                },
                "defaulted": (
                    1 if limit == 900_000 else dice.choice([0] * 6 + [1, 1, -1, None])
                ),
            }
        )
    return rows + [
        {**rows[1], "applicant_id": -5, "limit_bal": 10**7, "defaulted": None}
    ]


def scores(dice):
    """Build scores for typical models and ones with a constant score, one class, one row or equal curve steps."""
    score_values = [0.0, 0.1, 0.3, 0.3, 0.5, 0.7, 0.9, 1.0, 1.5, -0.1, NAN, None]
    entries = [
        (
            task,
            name,
            dice.choice([*score_values, dice.random(), dice.random()]),
            dice.choice([0, 0, 1, 1, -1, None]),
        )
        for task, name in [("fraud", "a"), ("fraud", "b"), ("credit", "a")]
        for _ in range(200)
    ]
    entries += [("credit", "flat", 0.25, i % 2) for i in range(12)]
    entries += [("fraud", "A", i / 10, 0) for i in range(8)]
    entries += [("churn", "events only", i / 10, 1) for i in range(8)]
    entries += [
        ("churn", name, i / 99, int(i > 60))
        for name in ("twin", "Twin")
        for i in range(99)
    ]
    entries += [("credit", "lonely", 0.5, 1), ("credit", "unusable", NAN, 1)]
    return [
        {
            "score_id": i,
            "case_id": i,
            "task": task,
            "model_name": name,
            "fold_no": dice.choice([1, 2, 3, 7, None]),
            "score": score,
            "outcome": outcome,
            "amount": dice.choice([0.1, 0.2, 5.0, 19.99, -3.0, None]),
            "scored_at": datetime(2024, 10, 1, 23, 59, 59)
            + timedelta(seconds=dice.choice([0, 1, 90_000])),
        }
        for i, (task, name, score, outcome) in enumerate(entries)
    ]


BUILDERS = [
    (tables.TRANSACTIONS, transactions),
    (tables.MEMBERS, members),
    (tables.AUTHORIZATIONS, authorizations),
    (tables.APPLICANTS, applicants),
    (tables.SCORE_LOG, scores),
]


def write_tables(output_dir, model_dir, keep=slice(None)):
    """Write the ``keep`` slice of each table to ``output_dir`` and copy the saved models from ``model_dir``."""
    for table, build_rows in BUILDERS:
        write_rows(table, table.path(output_dir), build_rows(random.Random(7))[keep])
    pq.write_table(
        pq.read_table(tables.SAVED_TREES.path(model_dir)),
        tables.SAVED_TREES.path(output_dir),
    )
    return str(output_dir)
