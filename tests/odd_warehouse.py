"""Generate a small synthetic test warehouse in which nearly every row is an edge case.

Values are sampled from small pools, so nulls, duplicates, ties, skewed keys and cycles are common.
The CSV records are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us")
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()

TIMES = [
    None,
    datetime(2024, 2, 29),
    datetime(2024, 9, 1),
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 500),
    datetime(2025, 3, 11),
    datetime(2025, 3, 31, 12),
]
FUTURE_TIMES = [datetime(2030, 1, 1), datetime(2031, 5, 5, 5, 5, 5, 5)]
IDS = [None, 0, -1, 2**40, *[7] * 12, *range(1, 25)]
ACCOUNT_IDS = [None, 0, -4, 99, *[1] * 6, *range(1, 12)]
COLORS = [
    None,
    "",
    "blue",
    "blue",
    "Blue",
    "blue ",
    "blué",
    "blue\u0301",
    "a|b",
    "\U0001f3a8" * 12,
]
DAYS = [
    None,
    "",
    "2025-01-01",
    "2025-01-02",
    "0000-00-00",
    "a/b=c%",
    "É" * 300,
    "_null",
    "null",
]
AMOUNTS = [
    None,
    *map(Decimal, ("0.00", "-5.25", "10.00", "11.00", "11.01", "9999999.99")),
]

ENTRY_SPEC = {
    "id": (LONG, IDS),
    "account_id": (LONG, ACCOUNT_IDS),
    "ref_code": (
        TEXT,
        [None, "", " ", "réf-1", "REF-1", " ref-1 ", "re\u0301f-1", "maß", "mass"],
    ),
    "color": (TEXT, COLORS),
    "date_day": (TEXT, DAYS),
    "row_status": (
        TEXT,
        [None, "", "placed", "placed", "paid", "Paid", "closed", "returned"],
    ),
    "qty": (INT, [None, 0, -1, 1, 2**31 - 1]),
    "amount": (pa.decimal128(10, 2), AMOUNTS),
    "updated_at": (TIME, TIMES[:5]),
    "note": (TEXT, [None, "", "it's\\", "x" * 20_000]),
}
DELIVERY_SPEC = ENTRY_SPEC | {
    "run_no": (INT, [-1, 2, 10]),
    "date_day": (
        TEXT,
        [*DAYS[:3], *DAYS[4:], *(f"2025-02-{day}" for day in range(10, 20))],
    ),
    "qty": (LONG, [None, 0, 1, 5, 2**31, -(2**31) - 1]),
    "amount": (pa.decimal128(14, 2), [*AMOUNTS, Decimal("-999999999999.99")]),
    "updated_at": (TIME, TIMES * 8 + FUTURE_TIMES),
    "sent_at": (
        TEXT,
        [None, "", "2025-03-09 02:30:00", "0001-01-01 00:00:00", "0000-01-01 00:00:00"]
        + [
            "2025-02-30 00:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 00:00:00\n",
            "2025-1-1 0:0:0",
        ],
    ),
}
ACCOUNT_SPEC = {
    "account_id": (LONG, ACCOUNT_IDS),
    "account_name": (TEXT, [None, "Ana", "Ana", "Ana"]),
    "plan_code": (TEXT, [None, "free", "pro", "Pro"]),
    "city": (TEXT, [None, "", "Malmö", "Malmö"]),
    "credit_limit": (pa.decimal128(12, 2), AMOUNTS),
    "updated_at": (TIME, TIMES),
}
VERSION_SPEC = {
    "scd_id": (TEXT, [f"{number:032x}" for number in range(25)]),
    **ACCOUNT_SPEC,
    "scd_updated_at": (TIME, TIMES),
    "valid_from": (TIME, TIMES),
    "valid_to": (TIME, [None] * 4 + TIMES),
}

SWATCH_HEADER = "id,color,active,day,seen_at,amount,code,note"
CSV_FILES = [
    (
        "swatches",
        [
            SWATCH_HEADER,
            '1,blue,TRUE,2024-02-29,2025-03-09 02:30:00,-1.5,007,"a ""b"", c\r\nd\\"',
            '-999999999999999999,"",,,,,, x ',
            '-999999999999999999,"",,,,,, x ',
            '2,blue,true,,,,,"never closed',
            '3,bl"ue,true,,,,,',
            '4,"blue"x,true,,,,,',
            "5,blue",
            "",
            "1234567890123456789,,,,,,,",
            " 6,,yes,,,,,",
            "6,,yes,2025-02-30,,,,",
            "6,,,2025-02-30,,,,",
            "6,,,,2025-01-01,,,",
            "6,,,,,1.234,,",
            f'7,,,0001-01-01,9999-12-31 23:59:59,9999999999.99,,"{chr(34) * 20_000}"',
        ],
    ),
    ("swatches", ['note,"id",Color,"two\nlines"', "né,8,red,", ",,,"]),
    ("swatches", ["code", "", '""', "0"]),
    ("swatches", [SWATCH_HEADER]),
    ("swatches", ["id,id", "1,2"]),
    ("swatches", ['id,"color', "1,blue"]),
    ("swatches", [None, "id,color", "1,blue"]),
    ("price_lists", ["price_cents,color", "12,blue", "x,", '3,"a|b"', "Blue"]),
    (
        "zones",
        [
            "a,b,c,d,e,",
            "1,1,true,2025-01-01,2025-01-01,",
            "-2,1.5,False,,2025-01-01 10:00:00,",
        ],
    ),
    ("zones", ["a,unused"]),
    ("price_lists", ["Color,,a b.c", "Blue,1,2"]),
]


def write_warehouse(folder: Path, seed: int = 1) -> None:
    """Write all input tables for the built-in jobs to ``folder`` as Parquet."""
    rng = random.Random(seed)

    def generate_table(spec: dict, n_rows: int, **overrides: list) -> pa.Table:
        return pa.table(
            {
                name: pa.array(
                    overrides.get(name) or rng.choices(pool, k=n_rows), dtype
                )
                for name, (dtype, pool) in spec.items()
            }
        )

    def add_duplicates(table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [table, table.take(rng.choices(range(len(table)), k=15))]
        )

    def generate_sequenced_table(spec: dict, n_rows: int) -> pa.Table:
        return add_duplicates(
            generate_table(
                {"seq_no": (LONG, []), **spec}, n_rows, seq_no=list(range(n_rows))
            )
        )

    target = add_duplicates(generate_table(ENTRY_SPEC, 45))
    owner_spec = {
        "email": (TEXT, [None, "a@example.com", "A@example.com"]),
        "parent_id": (LONG, []),
    }
    parent_ids = [None, 1, 3, 5, 4, 77, 6, 7, 8, 9, 6, 4]
    change_spec = {
        "change_type": (TEXT, ["insert", "update", "update", "delete", "UPDATE"])
    }
    tables = {
        "model_target": target,
        "model_replica": pa.concat_tables(
            [target.slice(8), target.slice(20, 3), generate_table(ENTRY_SPEC, 10)]
        ),
        "model_batches": generate_sequenced_table(DELIVERY_SPEC, 90),
        "accounts": generate_table(
            ACCOUNT_SPEC | owner_spec,
            12,
            account_id=list(range(1, 13)),
            parent_id=parent_ids,
        ),
        "account_extracts": generate_sequenced_table(
            {"run_at": (TIME, TIMES[3:6]), **ACCOUNT_SPEC}, 50
        ),
        "account_history": add_duplicates(
            generate_table(
                VERSION_SPEC | {"credit_limit": (pa.decimal128(9, 2), AMOUNTS)}, 50
            )
        ),
        "staged_changes": add_duplicates(
            generate_table(
                VERSION_SPEC | change_spec | {"unique_key": (LONG, ACCOUNT_IDS)}, 30
            )
        ),
        "color_codes": pa.table(
            {
                "color": ["blue", "BLUE", ""],
                "family": ["cool", None, "warm"],
                "hex_code": ["#00f"] * 3,
            }
        ),
        "csv_records": _build_csv_records(),
        **_generate_catalog_tables(rng),
        **_generate_order_tables(generate_table),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def _build_csv_records() -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "file_id": file_id,
                "record_no": record_no,
                "dataset": dataset,
                "record_text": text,
            }
            for file_id, (dataset, records) in enumerate(CSV_FILES)
            for record_no, text in reversed(list(enumerate(records)))
            if text is not None
        ]
    )


def _generate_catalog_tables(rng: random.Random) -> dict[str, pa.Table]:
    schemas = ["shop", "Shop", "SYS"]
    table_names = ["a", "A", "b", "c", "d", "e"]
    data_types = [
        "int",
        "BIGINT",
        "varchar",
        "text",
        "timestamp",
        "datetime",
        "tinyint",
    ]
    relations = [
        {
            "table_schema": schema,
            "table_name": name,
            "table_type": rng.choice(
                ["VIEW", "VIEW", "VIEW", "BASE TABLE", "SYSTEM VIEW"]
            ),
            "reads_from": rng.choices([*table_names, None, "gone"], k=rng.randrange(4))
            or None,
        }
        for schema in schemas
        for name in rng.sample(table_names, 5)
    ]
    columns = [
        {
            "table_schema": schema,
            "table_name": name,
            "column_name": column,
            "ordinal_position": position,
            "data_type": rng.choice(data_types),
        }
        for schema in schemas
        for name in rng.sample(table_names, 5)
        for position, column in enumerate(
            rng.sample(["id", "ID", "from", "a b"], 3), start=1
        )
    ]
    contracts = {
        "model_name": ["a", "a", "a", "b", "absent"],
        "column_name": ["id", "Id", "from", "note", "id"],
        "ordinal_position": [1, 2, 3, 1, 1],
        "data_type": ["integer unsigned", "STRING", None, "text", "int"],
    }
    return {
        "catalog_relations": pa.Table.from_pylist(relations),
        "catalog_columns": pa.Table.from_pylist(columns),
        "contract_columns": pa.table(contracts),
    }


def _generate_order_tables(generate_table) -> dict[str, pa.Table]:
    dates = [None, datetime(1997, 12, 31), datetime(1998, 1, 1), datetime(1999, 1, 1)]
    prices = [None, float("nan"), float("inf"), 1e16, -2.5, 10.125, 99.99]
    orders_spec = {
        "o_orderkey": (LONG, []),
        "o_orderstatus": (TEXT, [None, "O", "F", "f"]),
        "o_totalprice": (pa.float64(), prices),
        "o_orderdate": (TIME, dates),
    }
    lineitem_spec = {
        "l_orderkey": (LONG, range(20, 50)),
        "l_shipdate": (
            TIME,
            [*dates, datetime(1995, 3, 31, 23), datetime(1998, 12, 1)],
        ),
        "l_returnflag": (TEXT, [None, "", "R"]),
        "l_linestatus": (TEXT, [None, "O", "o", "F"]),
    }
    return {
        "orders": generate_table(orders_spec, 40, o_orderkey=list(range(40))),
        "lineitem": generate_table(lineitem_spec, 60),
        "customer": generate_table({"c_acctbal": (pa.float64(), prices)}, 20),
    }
