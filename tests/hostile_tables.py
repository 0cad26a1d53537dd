"""Small input tables of edge-case values. All data, including the malformed lines, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillhouse.schemas import RAW_SALE_SCHEMA

DAYS = [date(2024, 2, 20) + timedelta(days=n) for n in range(45)]

_EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "pending",
        "2/30/2024",
        "13/1/2024",
        "3/4/24",
        "3/4/20245",
        "2024-3-4",
        "2024-02-30",
        "2024/03/04",
    ),
    *(
        "0000-01-01",
        "1/1/0000",
        "\t3/4/2024",
        "\xa02024-03-04",
        "٣/٤/٢٠٢٤",
        "2024-03-04 n/a",
        "+2024-03-04",
    ),
    *(
        " 03/10/2024 ",
        "3/10/2024x",
        "3/10/2024\n",
        "2024-03-10T02:30:00",
        "2024-03-1099",
        "12/31/2023",
    ),
]
_TIMES = [
    "7:05:09",
    "07:05:09",
    "2:30:00",
    "23:59:59",
    "0:00:00",
    "24:00:00",
    "7:60:00",
    "7:05:09\n",
    " 7:05:09",
    "",
    None,
]
_PRODUCT_TYPES = [
    *(
        "House espresso",
        "Green tea",
        "Hot cocoa",
        "Butter croissant",
        "Chai latte",
        "Brewed herbal tea",
        "Roasted beans",
    ),
    *(
        "Steamed milk",
        "Choc muffin",
        "COLD\xa0BREW",
        "cold \t brew",
        "Teaçaí",
        "tea_cup",
        "tea2",
        "抹茶 tea",
        "Soup",
    ),
    *(
        "evergreen teapot",
        "hot chocolates",
        "darkchoc",
        "Clothing",
        " clothing",
        "HOUSEWARES",
        "",
        None,
    ),
]
_PRODUCT_CATEGORIES = [
    "Hot Cups",
    "Hot Cups",
    "hot cups",
    "Oven, `Goods`.",
    "BRANDED",
    " branded",
    "Housewares",
    "🥐",
    "ｚ",
    "",
    None,
]
_PRODUCT_DETAILS = [
    "Small",
    "small ",
    'a "b", c',
    "a\\",
    '\\"',
    "two\r\nlines",
    "\r",
    "NA",
    "#1",
    "\ufeffx",
    "☕ " * 3000,
    "",
    None,
]
_MISSING = [None, math.nan, math.inf, -math.inf]

_SALES_FILES = {
    "plain.csv": [
        "transaction_id,transaction_date,transaction_qty,unit_price,product_type,extra",
        "1,1/5/2024,2,3.5,Latte,7",
        "1,1/5/2024,2,3.5,Latte,7",
        ' +2 ," 1/5/2024 ", 1e1 ,.5,"Green ""tea"", large",8',
        '9223372036854775808,NA,"2,50",$3,"",',
        "-9223372036854775808,null,1d,1e999,N/A ,9",
        "1.0,x,Infinity,-3.,soup,10",
        "transaction_id,transaction_date,transaction_qty,unit_price,product_type,extra",
        "",
        "1,2,3",
        "1,2,3,4,5,6,7",
        '1,2,3,4,a"b,6',
        '1,2,3,4,"a"b,6',
        '1,2,3,4, "a",6',
        '"1,2,3,4,5,6',
        '3,x,1,1,"' + 'long "" note, ' * 5000 + '",11',
    ],
    "billed.csv": [
        '\ufeffTransaction Date,Total-Bill, Product  Detail ,"Till N°, (Büro)",%',
        "x,-4.5,Mocha,1,",
        "x,,Soup,2,",
    ],
    "bare.csv": ["transaction_date", "x", " ", "", '""'],
    "header_only.csv": ["transaction_date,total_amount,note"],
    "colliding.csv": ["transaction_date,Unit Price,unit_price", "x,1,2"],
    "undated.csv": ["transaction_id", "1"],
    "broken.csv": ['transaction_date,"x', "a,b"],
    "blank.csv": ["", "transaction_date", "x"],
}
_SIGNAL_FILES = {
    "named.csv": [
        "Unnamed: 0, Date ,coffee,bakery,tea,chocolate",
        "0,2024-01-05 10:00,1,<1,NA, 2.5 ",
        '1,"2024-01-06",1,2,3,4',
        "2, 2024-01-07,1,2,3,4",
        "3,2024-02-30,1,2,3,4",
        "4,2024-01-08,1,2,3",
    ],
    "indexed.csv": ["Tea,Coffee,Bakery,Chocolate,Unnamed: 0", "1,2,3,4,2024-01-05"],
    "nameless.csv": [
        ",coffee,bakery,tea,chocolate",
        "2024-01-05,1,2,3,4",
        ",coffee,bakery,tea,chocolate",
    ],
    "short.csv": ["date,coffee,tea", "2024-01-05,1,2"],
}

_DQ_RESULTS = [
    {"rule": "range", "target": "revenue", "ok": False},
    {"rule": "nulls", "target": ["a", "b"], "ok": True},
    {"rule": "nulls", "target": ["a", 1], "ok": False},
    {"rule": "nulls", "target": ["a", None], "ok": False},
    {"rule": "nulls", "ok": True},
    {"rule": 5, "target": "x", "ok": True},
    {"rule": "range", "target": "x", "ok": "true"},
    "not a check",
    None,
]
_LOG_RECORDS = [
    {
        "stage": "transform",
        "dq_rules": _DQ_RESULTS,
        "timestamp": "2024-03-10 02:30:00",
        "exec_seconds": 2,
        "rows": 5,
    },
    {
        "stage": "transform",
        "dq_rules": _DQ_RESULTS[:2],
        "timestamp": "2024-02-30 00:00:00",
        "exec_seconds": 1e-7,
    },
    {
        "stage": "transform",
        "dq_rules": _DQ_RESULTS[0],
        "timestamp": "2024-03-10T02:30:00",
        "exec_seconds": "3",
        "rows": "5",
    },
    {
        "stage": "extract",
        "params": {"geo": "é\n", "keywords": ["a", "b"]},
        "rows": 1.5,
        "timestamp": "2024-03-10 24:00:00",
    },
    {
        "stage": "extract",
        "params": {"geo": 7, "keywords": ["a", 1]},
        "rows": 2**63,
        "status": ["failed"],
    },
    {
        "stage": "extract",
        "params": {"keywords": []},
        "Status": "failed",
        "message": {"a": 1},
        "exec_seconds": 0.25,
    },
    {
        "stage": "load",
        "status": "failed",
        "message": "x" * 20000,
        "params": "none",
        "tables_loaded": [1],
    },
    {
        "stage": "load",
        "status": "success",
        "tables_loaded": {"fact_sales": -3},
        "tables": {"raw_sales": {"rows": 2**40}},
    },
    {"stage": 5},
    {"stage": None},
    {"Stage": "load"},
    [{"stage": "load"}],
]
_MALFORMED_LOG_LINES = [
    '{"stage": "load"',
    '{"stage": "load"} again',
    '{"stage": "a"}{"stage": "b"}',
    "{'stage': 'a'}",
    "null",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write every edge-case input table as Parquet and return the directory path."""
    for name, table in _tables(random.Random(7)).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write every input table with its schema but no rows, and return the directory path."""
    for name, table in _tables(random.Random(7)).items():
        pq.write_table(table.slice(0, 0), output_dir / f"{name}.parquet")
    return str(output_dir)


def _tables(rng: random.Random) -> dict[str, pa.Table]:
    sales = _generate_sales(rng, 1500)
    late_sales = _generate_sales(rng, 200) + [
        {**sale, "row_seq": 10**6 + n} for n, sale in enumerate(sales[:100])
    ]
    delivered_sales = [
        {**sale, "delivered_at": datetime(2024, 4, rng.randint(5, 7))}
        for sale in late_sales
    ]
    log_lines = [
        *map(json.dumps, _LOG_RECORDS),
        *_MALFORMED_LOG_LINES,
        ' {"stage": "load"} ',
    ] * 4
    return {
        "raw_sales": create_arrow_table(sales, RAW_SALE_SCHEMA),
        "late_sales": create_arrow_table(
            delivered_sales, {**RAW_SALE_SCHEMA, "delivered_at": "timestamp_ntz"}
        ),
        "raw_trends": _generate_saved_series(rng),
        "trend_pulls": _generate_signal_pulls(rng),
        "staged_sales": _generate_staged_sales(rng),
        "sales_csv_lines": _build_lines_table(_SALES_FILES),
        "trend_csv_lines": _build_lines_table(_SIGNAL_FILES),
        "run_log_lines": create_arrow_table(
            [
                (n, rng.choice(["north", "North", None]), line)
                for n, line in enumerate(log_lines)
            ],
            {"row_seq": "bigint", "site": "string", "line_text": "string"},
        ),
    }


def _generate_sales(rng: random.Random, n_rows: int) -> list[dict]:
    choice = rng.choice

    def generate_date_string() -> str | None:
        day = choice(DAYS)
        return choice(
            [
                str(day),
                str(day),
                f"{day.month}/{day.day}/{day.year}",
                choice(_EDGE_CASE_DATES),
            ]
        )

    return [
        {
            "row_seq": row_seq,
            "transaction_id": choice(
                [None, 2**63 - 1, -5, *(rng.randrange(2000) for _ in range(17))]
            ),
            "transaction_date": generate_date_string(),
            "transaction_time": choice(_TIMES),
            "transaction_qty": choice(
                [1.0] * 6 + [2.0] * 5 + [0.0, -1.0, 0.5, 40.0, choice(_MISSING)]
            ),
            "store_id": choice([None, 0, 1, 1, 1, 2, 3, 4, -(2**40)]),
            "store_location": choice(["Quay", 'Mall "Upper", East', "", None]),
            "product_id": choice([None, *range(9)]),
            "unit_price": choice(
                [rng.randint(8, 30) / 4] * 12 + [0.0, -3.25, 450.0, choice(_MISSING)]
            ),
            "product_category": choice(_PRODUCT_CATEGORIES),
            "product_type": choice(_PRODUCT_TYPES),
            "product_detail": choice(_PRODUCT_DETAILS),
        }
        for row_seq in rng.sample(range(-50, 5 * n_rows), n_rows)
    ]


def _generate_saved_series(rng: random.Random) -> pa.Table:
    date_strings = [
        *map(str, DAYS[4:35]),
        *(f"{day} 18:00" for day in DAYS[10:14]),
        " 2024-02-21",
        "total",
        "2024-02-30",
        None,
    ]
    rows = [
        (text, *(rng.choice([None, 0, *range(40, 48)]) for _ in range(4)), False)
        for text in date_strings
    ]
    rows += [
        (str(DAYS[36]), None, None, None, None, True),
        *((str(day), 1, 2, 3, 4, None) for day in DAYS[37:39]),
    ]
    keyword_columns = dict.fromkeys(["coffee", "bakery", "tea", "chocolate"], "int")
    return create_arrow_table(
        rows, {"trend_date": "string", **keyword_columns, "ispartial": "boolean"}
    )


def _generate_signal_pulls(rng: random.Random) -> pa.Table:
    rows = []
    for pull_id in range(40):
        geo = rng.choice(["US-NY", "US-NY", "us-ny", None])
        start = rng.randrange(40)
        pulled_at = datetime(2024, rng.choice([4, 9]), 10, 2, 30)
        for day in DAYS[start : start + rng.randint(1, 6)]:
            values = [rng.choice([None, 0, *range(1, 101, 9)]) for _ in range(5)]
            rows.append(
                (pull_id, geo, pulled_at, day, *values, rng.choice([False, True, None]))
            )
    keyword_columns = dict.fromkeys(
        ["coffee", "bakery", "tea", "chocolate", "milk"], "int"
    )
    schema = {
        "pull_id": "bigint",
        "geo": "string",
        "pulled_at": "timestamp_ntz",
        "trend_date": "date",
        **keyword_columns,
    }
    return create_arrow_table(rows + rows[::7], {**schema, "ispartial": "boolean"})


def _generate_staged_sales(rng: random.Random) -> pa.Table:
    choice = rng.choice
    edge_case_date_keys = [
        None,
        "0",
        "-0",
        "",
        "n/a",
        " 20240304 ",
        "+20240304",
        "20240230",
        "00000101",
        "2024030",
        "9" * 24,
        "1.0",
    ]
    rows = [
        (
            row_seq,
            choice(
                [None, "", "k1", "K1", *(f"k{rng.randrange(900)}" for _ in range(20))]
            ),
            choice([None, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 4)]),
            choice([f"{choice(DAYS):%Y%m%d}", choice(edge_case_date_keys)]),
            choice(["coffee", "tea", "bakery", "Tea", "tea ", "", None]),
            choice(
                [rng.uniform(1, 9)] * 15
                + [rng.uniform(1e3, 1e6), -2.5, 0.0, choice(_MISSING)]
            ),
        )
        for row_seq in rng.sample(range(5000), 600)
    ]
    schema = {
        "row_seq": "bigint",
        "transaction_key": "string",
        "transaction_date": "timestamp_ntz",
        "date_key": "string",
    }
    return create_arrow_table(
        rows, {**schema, "product_category": "string", "gross_revenue": "double"}
    )


def _build_lines_table(files: dict[str, list[str]]) -> pa.Table:
    rows = [
        (name, 3 * n + 5, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    return create_arrow_table(
        reversed(rows),
        {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    )
