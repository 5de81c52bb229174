"""Synthetic source tables for tests, including deliberately corrupted values and malformed CSV lines."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import SALE_COLUMNS, SOURCE_TABLES

NAN, INFINITY = float("nan"), float("inf")
HEADER = "order_id,customer_id,product,city,amount,quantity,order_date"

CITIES = [
    {"city": "Avon", "province": "West"},
    {"city": "AVON", "province": "East"},
    {"city": "Avox", "province": "West"},
    {"city": "Brévan, Upper", "province": "East"},
    {"city": "Ey", "province": "North"},
    {"city": "Nosale", "province": "North"},
]
PRODUCTS = [
    {"product": "Cable", "category": "Parts", "min_price": 1.005, "max_price": 50.0},
    {
        "product": 'Dock 12"',
        "category": "Parts",
        "min_price": None,
        "max_price": 99.995,
    },
    {
        "product": "Drive, black",
        "category": "Storage",
        "min_price": NAN,
        "max_price": INFINITY,
    },
    {"product": "Écran", "category": "Screens", "min_price": 80.0, "max_price": 20.0},
    {
        "product": "Router",
        "category": "Network",
        "min_price": INFINITY,
        "max_price": -INFINITY,
    },
    {"product": "Scanner", "category": "Office", "min_price": 10.0, "max_price": None},
    {"product": "Stylus", "category": "Office", "min_price": 0.0, "max_price": 500.0},
]

_EDGE_CASE_VALUES = {
    "order_id": [None, -1, 0, 2**63 - 1, -(2**63)],
    "customer_id": [None, None, -5, 2**62],
    "product": [
        None,
        "",
        " Cable",
        "cable",
        "Cabel",
        "Écran",
        "ｚ",
        "\U0001f5a8",
        "Rooter",
        "x" * 5000,
    ],
    "city": [
        None,
        None,
        "",
        " ",
        "avon",
        "Avo",
        "Avon ",
        "Brévan, Upper",
        "ｚ",
        "\U0001f3d9",
        "E",
    ],
    "amount": [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        -3.5,
        0.001,
        0.005,
        1.005,
        2.675,
        0.1 + 0.2,
        1e10 + 0.01,
    ],
    "quantity": [None, 0, -2, 40, 999],
    "order_date": [
        None,
        "",
        "pending",
        "2025-02-29",
        "2024-02-29",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "0000-01-01",
        "2025-01-05 10:00",
        "20250105",
        "2021-01-03",
    ],
}

EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "\t",
    HEADER,
    ",,,,,,",
    '"","","","","","",""',
    "1,2,3",
    "1,2,a,b,1.5,1,2025-01-01,extra",
    '1,2,"open,b,1.5,1,2025-01-01',
    '1,2,str"ay,b,1.5,1,2025-01-01',
    '1,2,"a"x,b,1.5,1,2025-01-01',
    '1,2, "a",b,1.5,1,2025-01-01',
    "1,2,a,b,1.5,2.0,2025-01-01",
    "9223372036854775808,2,a,b,1.5,1,x",
    "1,2,a,b,Infinity,1,x",
    "1,2,a,b,1.5d,1,x",
    "1,2,a,b,0x10,1,x",
    "١,2,a,b,1.5,1,x",
    "1,2,a,b,., 1,x",
    "1,2,a,b,1.5,\t1,x",
    "1, NA,a,b,1.5,1,x",
    "1, ,a,b,1.5,1,x",
    "1_0,2,a,b,1.5,1,x",
]
VALID_LINES = [
    "1,2,Cable,Avon,1.5,1,2025-01-01",
    '-9223372036854775808,+007,"Dock 12""","Brévan, Upper", -.5e+2 , 3 ,not a date',
    '"4","NA","#N/A N/A","",5.,"null",""""',
    "5,<NA>, padded ,back\\slash,1E3,-0, NA",
    '#NA,6,"a\\"",""b",#city,NaN,None,',
]


def sale(**overrides) -> dict:
    """Build a Bronze row from defaults that pass every quality check, applying the given overrides."""
    row = {
        "order_id": 1,
        "customer_id": 10,
        "product": "Cable",
        "city": "Avon",
        "amount": 10.0,
        "quantity": 1,
        "order_date": "2025-01-06",
        "batch_id": 1,
        "ingested_at": datetime(2025, 1, 7, 3),
    }
    return row | overrides


def change(change_id: int, change_type: str, hour: int, **overrides) -> dict:
    """Build a change feed row timestamped ``hour`` hours after 2025-01-07 00:00."""
    changed_at = datetime(2025, 1, 7) + timedelta(hours=hour)
    return sale(
        change_id=change_id, change_type=change_type, changed_at=changed_at, **overrides
    )


def erasure_request(request_id: int, customer_id: int | None) -> dict:
    """Build an erasure request row. Requests with ``request_id >= 5`` are dated in 2026."""
    requested_at = datetime(2025, 12, 27) + timedelta(days=request_id)
    return {
        "request_id": request_id,
        "customer_id": customer_id,
        "requested_at": requested_at,
    }


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_TABLES[table_name]))


def create_source_df(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "bronze_sales"
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given source table."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), SOURCE_TABLES[table_name]
    )


def append_source_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append ``rows`` to a source table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables. Omitted tables are empty, except for the city and product reference tables."""
    tables = {"known_cities": CITIES, "known_products": PRODUCTS} | tables
    for table_name in SOURCE_TABLES:
        append_source_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with nulls, ties, duplicates, extreme values and hot keys covering a third of the rows."""
    rng = random.Random(seed)
    bronze_rows = _generate_edge_case_bronze(rng)
    return {
        "bronze_sales": bronze_rows,
        "sales_extract": _generate_edge_case_extract(rng, bronze_rows),
        "sales_changes": _generate_edge_case_changes(rng, bronze_rows),
        "sales_csv_lines": _generate_edge_case_lines(rng),
        "quality_rules": _generate_edge_case_rules(),
        "erasure_requests": [
            erasure_request(*args)
            for args in enumerate([11, 12, 12, None, 999, 2**62, 7, 11, 40])
        ],
    }


def _generate_valid_sale(rng: random.Random, order_id: int) -> dict:
    order_date = rng.choice(
        [date(2024, 10, 20), date(2025, 6, 1), date(2025, 10, 5)]
    ) + timedelta(rng.randrange(88))
    ingestion_date = order_date + timedelta(rng.choice([-1, 1, 1, 1, 1, 2, 13, 14, 40]))
    return {
        "order_id": order_id,
        "customer_id": 7 if rng.random() < 1 / 3 else rng.randrange(10, 70),
        "product": rng.choice(PRODUCTS)["product"],
        "city": rng.choice(CITIES[:-1])["city"],
        "amount": rng.choice([10.0, 50.0, rng.randrange(1, 20_000) / 100]),
        "quantity": rng.randrange(1, 6),
        "order_date": order_date.isoformat(),
        "batch_id": ingestion_date.toordinal() // 2,
        "ingested_at": datetime(
            ingestion_date.year,
            ingestion_date.month,
            ingestion_date.day,
            rng.choice([0, 0, 23]),
        ),
    }


def _inject_edge_case_values(rng: random.Random, row: dict, rate: float) -> dict:
    return row | {
        column: rng.choice(values)
        for column, values in _EDGE_CASE_VALUES.items()
        if rng.random() < rate
    }


def _generate_edge_case_bronze(rng: random.Random) -> list[dict]:
    rows = [
        _inject_edge_case_values(rng, _generate_valid_sale(rng, order_id), 0.1)
        for order_id in range(100, 900)
    ]
    for base_row in rng.sample(rows, 25):
        rows += [
            base_row
            | {"order_id": len(rows) + 100 + i, "product": PRODUCTS[i]["product"]}
            for i in range(5)
        ]
    rows += [_generate_valid_sale(rng, 5) for _ in range(300)] + [
        sale(order_id=5)
    ] * 250
    for original in rng.sample(rows[:800], 40):
        rows += [
            original,
            original | {"quantity": 2},
            original | {"order_id": rng.randrange(100, 900)},
        ]
    rng.shuffle(rows)
    return rows


def _generate_edge_case_extract(
    rng: random.Random, bronze_rows: list[dict]
) -> list[dict]:
    """Generate an extract that passes the quality gate and staging but has nulls that only the model tests detect."""
    known_values = {
        "city": [row["city"] for row in CITIES],
        "product": [row["product"] for row in PRODUCTS],
    }
    orders = {
        order_id: _generate_valid_sale(rng, order_id)
        for order_id in [5, *range(880, 900), *range(5000, 5020)]
    }
    for row in bronze_rows:
        has_valid_values = all(
            row[column] in values for column, values in known_values.items()
        ) and row["amount"] in (10.0, 50.0, 1.005)
        has_valid_date = row["order_date"] not in _EDGE_CASE_VALUES["order_date"]
        if (
            has_valid_values
            and has_valid_date
            and row["order_id"]
            and row["quantity"] in (1, 2, 3)
        ):
            orders.setdefault(row["order_id"], row)
    recent_orders = [
        row
        for row in orders.values()
        if row["order_date"] >= "2025-06" or row["order_id"] == 5
    ]
    nullable_columns = ("customer_id", "product", "city", "quantity", "order_date")
    return [
        row | {column: None for column in nullable_columns if rng.random() < 0.05}
        for row in recent_orders
    ]


def _generate_edge_case_changes(
    rng: random.Random, bronze_rows: list[dict]
) -> list[dict]:
    delays = [
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(days=3),
        timedelta(days=7),
        timedelta(7, 0, 1),
    ]
    targets = rng.sample(
        [row for row in bronze_rows if row["order_id"] is not None], 90
    ) + [_generate_valid_sale(rng, 9000)]
    changes = []
    for change_id in rng.sample(range(10_000), 400):
        target = rng.choice(targets)
        row = _inject_edge_case_values(rng, target, 0.05) | {
            "order_id": target["order_id"],
            "change_id": change_id,
            "change_type": rng.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            "changed_at": target["ingested_at"] + rng.choice(delays),
        }
        has_null_payload = row["change_type"] == "delete" or rng.random() < 0.03
        changes.append(
            row | dict.fromkeys(SALE_COLUMNS[1:]) if has_null_payload else row
        )
    return changes + rng.sample(changes, 40)


def _generate_edge_case_lines(rng: random.Random) -> list[dict]:
    files = [
        [HEADER, *VALID_LINES * 20, "", None, ",,,,,,"],
        [HEADER, *VALID_LINES, *EDGE_CASE_LINES],
        [HEADER],
        [HEADER, VALID_LINES[0], " "],
        [HEADER, VALID_LINES[0], HEADER],
        [None, HEADER, VALID_LINES[0]],
        ["", HEADER, VALID_LINES[0]],
        ['"order_id,amount', "1,2"],
        [HEADER.upper(), *VALID_LINES],
        [
            '" Quantity ",till,order_id,ORDER_ID,,city',
            "2,x,7,y,,Avon",
            "2.5,x,8,9,,Avon",
            "2,x,7",
            "NA,,9,,,",
        ],
        ["product,amount", "Cable,1.5", "Cable,2"],
        ["order_id", "7", " ", '""'],
        [f"\ufeff{HEADER}", VALID_LINES[0]],
        [HEADER, '1,2,"carriage\rreturn",Avon,1.5,1,2025-01-01'],
    ]
    lines = [
        {"file_id": file_id, "line_no": file_id + 2 * line_index, "line_text": text}
        for file_id, file_lines in enumerate(files, start=-1)
        for line_index, text in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    return lines


def _generate_edge_case_rules() -> list[dict]:
    rules = [
        {"rule_type": "not_null", "column_name": "amount"},
        {"rule_type": "not_null", "column_name": "city", "mostly": 0.9},
        {"rule_type": "not_null", "column_name": "order_date", "mostly": NAN},
        {"rule_type": "unique", "column_name": "order_id"},
        {"rule_type": "unique", "column_name": "order_id", "mostly": 0.1},
        {"rule_type": "unique", "column_name": "amount", "mostly": 0.0},
        {
            "rule_type": "between",
            "column_name": "amount",
            "min_value": 0.0,
            "strict_min": True,
        },
        {
            "rule_type": "between",
            "column_name": "amount",
            "min_value": NAN,
            "max_value": 50.0,
        },
        {
            "rule_type": "between",
            "column_name": "quantity",
            "min_value": 0.5,
            "max_value": INFINITY,
        },
        {"rule_type": "between", "column_name": "customer_id"},
        {
            "rule_type": "in_set",
            "column_name": "city",
            "value_set": ["Avon", "Avon", None, ""],
            "mostly": 0.2,
        },
        {"rule_type": "in_set", "column_name": "product"},
        {"rule_type": "in_set", "column_name": "quantity", "value_set": ["1"]},
        {"rule_type": "between", "column_name": "city", "min_value": 0.0},
        {"rule_type": "not_null", "column_name": "batch_id"},
        {"rule_type": "not_null", "column_name": "City"},
        {"rule_type": "matches", "column_name": "city"},
    ]
    return [rule | {"rule_id": rule_id} for rule_id, rule in enumerate(rules)]
