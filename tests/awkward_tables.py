"""Small input tables covering edge cases. All rows, including corrupt ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockwright.sources.schemas import TABLE_SCHEMAS
from tests.support import day

NAN = math.nan

EDGE_CASE_NAMES = [
    "",
    " Tents",
    "Tents ",
    "tents",
    "NA",
    "null",
    'Pots, 12" & "Lids"',
    "Back\\slash\\",
    "Two\r\nlines\n",
    "#hash",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{TENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{PACKAGE}",
    "Long " * 80,
]

VALID_TIMES = [
    "3/14/2021 2:30",
    "11/07/2021 01:30",
    "02/29/2020 00:00",
    "12/31/2021 23:59",
    "1/1/0001 0:00",
    "10/10/1582 12:00",
    "12/31/9999 23:59",
]
MALFORMED_TIMES = [
    " ",
    "pending",
    "2/29/2021 8:30",
    "2/29/1900 8:30",
    "13/1/2021 9:00",
    "0/1/2021 9:00",
    "1/0/2021 9:00",
    "4/31/2021 9:00",
    "1/1/0000 9:00",
    "1/1/21 9:00",
    "1/1/2021 24:00",
    "1/1/2021 9:60",
    "1/1/2021 9:5",
    "1/1/2021 9:05:00",
    "1/1/2021  9:05",
    " 1/1/2021 9:05",
    "1/1/2021 9:05\n",
    "\N{ARABIC-INDIC DIGIT ONE}/1/2021 9:05",
    "2021-01-01 09:05",
]

EXPORT_HEADER = (
    "Line Ref,Shop Area,Category Name,Buyer Note,order date (DateOrders),"
    "Order Item Quantity,Sales,Order Item Discount Rate,Late_delivery_risk"
)
_EXPORT_RECORDS = [
    "1,North,Tents,,1/5/2021 9:05,3,29.85,0.1,1",
    "1,North,Tents,,1/5/2021 9:05,3,29.85,0.1,1",
    '2,North,"Pots, 12"" & ""Lids""","a,b\r\n\n""c""",1/5/2021 9:06,"4",-10,0,0',
    '3,South, Caf\N{LATIN SMALL LETTER E WITH ACUTE} ,"ends in \\",1/6/2021 0:00,-2,5.5,,1',
    '4,South,"Two\r\nlines\n",\\,1/6/2021 0:00,007,1.,.5,-0',
    '5,South,"",,1/6/2021 0:00,1,1,1,1',
    "6,South,NA,,soon,many,NaN,1e3,yes",
    "7,South,null,,1/7/2021 1:00,9223372036854775808, 1,+1,2147483648",
    "8,South,Next\x85line,,1/7/2021 1:00,1.0,2.50,0.25,1,surplus,fields",
    "#9,South,Tents",
    "",
    " ",
    ",,,,,,,,",
    '10,South,Tents,"' + 'long ""note"",\n' * 5000 + '",1/8/2021 1:00,,,,',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _arrow_type(dtype)
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _arrow_type(dtype: str) -> pa.DataType:
    if dtype in _ARROW_TYPES:
        return _ARROW_TYPES[dtype]
    fields = [
        field.split(":")
        for field in dtype.removeprefix("array<struct<")[:-2].split(",")
    ]
    return pa.list_(
        pa.struct({name: _ARROW_TYPES[field_type] for name, field_type in fields})
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    history = _make_history(rng)
    categories = sorted({row[0] for row in history})
    tables = {
        "demand_history": history,
        "order_lines": _make_order_lines(rng, categories),
        "order_files": _make_order_files(),
        **_make_forecasts(rng, history),
        "boosted_trees": [
            (3 * index, random_tree(rng, min(index, 4))) for index in range(40)
        ],
        "saved_codes": [
            (name, code) for code, name in enumerate(["gone", *categories[::3]])
        ],
        "seasonal_models": [
            _make_seasonal_model(rng, name) for name in ["gone", *categories[::2]]
        ],
        **_make_requests(rng, categories),
        **_make_normalised_orders(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_history(rng: random.Random) -> list[tuple]:
    def noisy_series(n_rows: int, span_days: int, mean: int) -> dict[int, int]:
        return {
            offset: mean + rng.randint(-20, 20)
            for offset in rng.sample(range(span_days), n_rows)
        }

    series = {
        name: noisy_series(rng.randint(35, 70), 90, rng.randint(15, 60))
        for name in EDGE_CASE_NAMES
    }
    series |= {
        f"{n} rows": noisy_series(n, 2 * n, 30) for n in [1, 2, 3, 9, 10, 12, 30, 31]
    }
    series |= {
        "constant": dict.fromkeys(range(45), 50),
        "constant twin": dict.fromkeys(range(45), 50),
        "zero": dict.fromkeys(range(40), 0),
        "returns": noisy_series(40, 60, -30),
        "huge": noisy_series(40, 40, 10**9),
        "sparse": noisy_series(33, 900, 20),
        "never busy": dict.fromkeys(range(400), 14),
    }

    def random_rate() -> float | None:
        return rng.choice([None, NAN, *[rng.choice([0.0, 0.1, rng.random()])] * 20])

    return [
        (
            name,
            day(offset),
            quantity,
            rng.choice([NAN, 1e-7, *[quantity / 3] * 9]),
            random_rate(),
            random_rate(),
        )
        for name, quantities in series.items()
        for offset, quantity in quantities.items()
    ]


def _make_order_lines(rng: random.Random, categories: list[str]) -> list[tuple]:
    edge_case_times = [None, "", *VALID_TIMES, *MALFORMED_TIMES]
    category_choices = [None, "new", *categories[::2], *["constant"] * 10]

    def make_line(item: int, delay_hours: int) -> tuple:
        ordered_at = datetime(2021, 2, 1) + timedelta(
            minutes=rng.randrange(100 * 24 * 60)
        )
        order_ts = f"{ordered_at.month}/{ordered_at.day}/{ordered_at.year} {ordered_at.hour}:{ordered_at:%M}"
        return (
            (item - 100) * 5003,
            rng.choice([None, *[item // 3] * 9]),
            edge_case_times[item] if item < len(edge_case_times) else order_ts,
            rng.choice(category_choices),
            rng.choice([None, 1, 1, 1, 2, 3]),
            rng.choice([None, "", "North", "North", "north"]),
            rng.choice([None, 0, -4, 10**10, *range(1, 60)]),
            rng.choice([None, NAN, *[rng.uniform(-9, 99)] * 9]),
            rng.choice([None, NAN, 0.0, 0.1, 0.25]),
            rng.choice([None, 7, 0, 0, 1, 1]),
            rng.choice([None, None, 'a "note",\nof two lines']),
            ordered_at
            + timedelta(hours=delay_hours, microseconds=rng.randrange(10**6)),
        )

    originals = [make_line(item, rng.choice([5, 5, 30, 900])) for item in range(900)]
    amended = [make_line(item, 2000) for item in range(0, 900, 9)]
    return originals + amended + originals[::11]


def _make_order_files() -> list[tuple]:
    contents = [
        "\n".join([EXPORT_HEADER, *_EXPORT_RECORDS]),
        "\r\n".join([EXPORT_HEADER, *_EXPORT_RECORDS, "", ""]),
        f"{EXPORT_HEADER}\n{_EXPORT_RECORDS[6]}\n",
        f"{EXPORT_HEADER}\n",
        EXPORT_HEADER,
        "",
        None,
    ]
    return [
        (
            index,
            f"{index // 2}.csv",
            datetime(2021, 2, 1),
            text and text.encode("latin-1"),
        )
        for index, text in enumerate(contents)
    ]


def _make_forecasts(rng: random.Random, history: list[tuple]) -> dict[str, list[tuple]]:
    def random_forecast(quantity: int) -> float | None:
        return rng.choice(
            [None, NAN, -3.5, *[quantity * rng.uniform(0.5, 1.5) + 1] * 12]
        )

    tree = [
        (*row[:3], random_forecast(row[2]))
        for row in history
        if row[0] != "NA" and rng.random() < 0.8
    ]
    seasonal = [
        (*row[:2], random_forecast(row[2])) for row in history if row[0] != "null"
    ]
    tree += [("apart", day(1), 5, 5.0), ("unscored", day(1), 5, NAN)]
    tree += [("agreeing", day(offset), 20, 18.0) for offset in range(12)]
    seasonal += [("apart", day(2), 5.0), ("unscored", day(1), 5.0)]
    seasonal += [("agreeing", day(offset), 18.0) for offset in range(12)]
    return {"tree_forecasts": tree, "seasonal_forecasts": seasonal}


def random_tree(rng: random.Random, depth: int, node_index: int = 0) -> list[tuple]:
    """Generate the nodes of a random tree whose thresholds often equal a feature value exactly."""
    if depth == 0 or (node_index > 0 and rng.random() < 0.15):
        return [(None, None, None, None, rng.uniform(-4, 6), rng.randint(1, 50))]
    feature = rng.randrange(12)
    thresholds = [
        [-1, 3],
        [2, 4],
        [0],
        [1, 2],
        [6, 9],
        *[[20, 35.5, 50]] * 5,
        *[[0, 0.1]] * 2,
    ]
    left = random_tree(rng, depth - 1, node_index + 1)
    right = random_tree(rng, depth - 1, node_index + 1 + len(left))
    children = (node_index + 1, node_index + 1 + len(left))
    threshold = float(rng.choice(thresholds[feature]))
    cover = left[0][-1] + right[0][-1]
    return [(feature, threshold, *children, None, cover), *left, *right]


def _make_seasonal_model(rng: random.Random, category: str) -> tuple:
    changepoints = [
        (rng.random(), rng.uniform(-0.2, 0.2)) for _ in range(rng.choice([0, 3, 40]))
    ]
    weekly, yearly = ([rng.uniform(-0.1, 0.1) for _ in range(size)] for size in [6, 20])
    trend = (rng.uniform(1, 90), rng.uniform(-0.2, 1), rng.uniform(-0.3, 0.3))
    return (
        category,
        day(20),
        rng.choice([1, 50, 700]),
        *trend,
        changepoints,
        weekly,
        yearly,
    )


def _make_requests(rng: random.Random, categories: list[str]) -> dict[str, list[tuple]]:
    category_choices = [
        None,
        "gone",
        "unknown",
        "TENTS",
        *categories,
        *["constant"] * 15,
    ]

    def make_request(request_id: int) -> tuple:
        return (
            request_id,
            datetime(2021, 3, 13, 22) + timedelta(hours=request_id % 50),
            rng.choice(category_choices),
        )

    horizons = [None, -7, 0, 1, 7, 30, 365, 366, 2**31 - 1]
    plan_params = [
        [None, -1, 0, 3, 14, 2**31 - 1],
        [None, NAN, 0.9, 0.95, 0.97, 0.98, 0.99, 95.0],
        [None, NAN, -1.0, 0.0, 12.5, 80.0],
        [None, NAN, -2.0, 0.0, 0.35, 4.5],
    ]
    forecasts = [
        (*make_request(request_id), rng.choice(horizons)) for request_id in range(300)
    ]
    plans = [
        (*make_request(request_id), *map(rng.choice, plan_params))
        for request_id in range(400)
    ]
    return {
        "forecast_requests": forecasts + forecasts[::4],
        "plan_requests": plans + plans[::3],
    }


def _make_normalised_orders(rng: random.Random) -> dict[str, list[tuple]]:
    quantities = [
        None,
        NAN,
        math.inf,
        1e19,
        2.0**63,
        -2.7,
        0.9,
        *[n + 0.5 for n in range(30)],
    ]
    return {
        "part": [(key, None if key == 0 else f"Brand {key % 18}") for key in range(30)],
        "orders": [(0, None)]
        + [
            (key, datetime(2021, 3, 1) + timedelta(hours=7 * key))
            for key in range(1, 90)
        ],
        "lineitem": [
            (rng.randrange(95), rng.choice([None, *range(32)]), rng.choice(quantities))
            for _ in range(500)
        ],
    }
