"""A small dataset of edge cases. All rows, including the corrupted text, are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from shelfcast.schemas import EXPORT_HEADERS, TABLES
from tests.support import NAN, Record, line, make_panel_records, write_parquet

HEADER = ",".join(EXPORT_HEADERS.values())
PANEL_START, PANEL_DAYS = date(2010, 9, 1), 430

# Maps each line column to (typical values, edge-case values).
_LINE_VALUES = {
    "invoice": (
        [f"7{n:05d}" for n in range(25)] + ["C70001", "C70002", "C70003"],
        [None, "", "c1", " C1", "C"],
    ),
    "stock_code": (
        ["20001"] * 30 + [f"3{n:04d}" for n in range(60)] + ["20001a", "20001A"],
        [
            None,
            "",
            "POST",
            "2000",
            "200011",
            "20001\n",
            "20001 ",
            "２０００１",
            "20001É",
        ],
    ),
    "description": (["TEAPOT"], [None, "teapot", "TEAPOT ", "x" * 5000]),
    "quantity": ([1, 1, 2, 3, 12], [None, 0, -1, -2, -12, 5000]),
    "price": ([0.5, 1.005, 2.675], [None, NAN, 0.0, -3.0, 0.001]),
    "customer_id": ([1] * 8 + list(range(2, 14)), [None, None, -5]),
    "country": (
        ["Averland"] * 3 + ["Pelagor"],
        [None, "averland", "Averland ", "", "Ünland"],
    ),
    "invoice_ts": (
        [datetime(2010, 10, 20, 9) + timedelta(hours=37 * n) for n in range(70)],
        [
            None,
            datetime(2010, 12, 1),
            datetime(2010, 11, 30, 23, 59, 59, 999999),
            datetime(2010, 9, 26, 2, 30),
        ],
    ),
}

_VALID_CSV_LINE = "7,20001,TEAPOT,2,2011-03-07 10:30:00,1.5,1,Averland"
_EXPORT_CSV_LINES = [
    _VALID_CSV_LINE,
    _VALID_CSV_LINE,
    '"7","20001","POT 9"", BOXED",-3,"2011-03-07 10:30:00",NaN,12.0,""',
    ",,,,,,,",
    f'7,20001,"{"long, " * 3000}",-9223372036854775807,2012-02-29 23:59:59,2,,Averland ',
    "",
    HEADER,
    '7,20001,"CUT OFF',
    '7,20001,TEAPOT,2,2011-03-07 10:30:00,1.5,1,"Averland',
    _VALID_CSV_LINE + ",",
    _VALID_CSV_LINE.replace(",2,", ",2.0,"),
    _VALID_CSV_LINE.replace(",2,", ", 2,"),
    _VALID_CSV_LINE.replace(",2,", ",9223372036854775808,"),
    _VALID_CSV_LINE.replace("03-07", "02-30"),
    _VALID_CSV_LINE.replace("10:30", "24:00"),
    _VALID_CSV_LINE.replace("1.5", '"1,5"'),
    _VALID_CSV_LINE.replace("1.5,1,", "1e3,guest,"),
    _VALID_CSV_LINE.replace(",1,", ",1.5,"),
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all standard tables as Parquet and return the directory path."""
    for table, records in build_edge_case_tables().items():
        write_parquet(data_dir / f"{table}.parquet", records, TABLES[table])
    return str(data_dir)


def build_edge_case_tables() -> dict[str, list[Record]]:
    """Generate deterministic records for all standard tables."""
    rng = random.Random(7)
    lines = _generate_lines(rng, 500)
    export_files, export_lines = _generate_exports()
    return {
        "invoice_lines": lines,
        "invoice_arrivals": _generate_arrivals(rng, lines),
        "export_files": export_files,
        "export_lines": export_lines,
        "demand_panel": make_panel_records(_generate_series(rng), PANEL_START),
        "forecast_log": _generate_forecasts(rng),
        "shop_closures": [
            {"closed_date": day, "reason": None}
            for day in (
                date(2010, 9, 1),
                date(2010, 12, 25),
                date(2010, 11, 2),
                date(2010, 11, 9),
                date(2030, 1, 1),
            )
            + (date(2011, 10, 25),) * 2
        ],
    }


def _generate_lines(rng: random.Random, count: int) -> list[Record]:
    lines = [
        {
            name: rng.choice(edge_cases if rng.random() < 0.12 else typical)
            for name, (typical, edge_cases) in _LINE_VALUES.items()
        }
        for _ in range(count)
    ]
    returns = [
        {
            **sale,
            "invoice": "C9",
            "quantity": -1,
            "invoice_ts": sale["invoice_ts"] + timedelta(hours=hours),
        }
        for sale, hours in zip(lines, [-2, 0, 0, 3, 30, 400] * 10, strict=False)
        if sale["invoice_ts"]
    ]
    near_duplicates = [
        {**original, "description": "RETYPED"} for original in lines[:15]
    ]
    undated_line = line(
        stock_code="29999", invoice_ts=None, quantity=900, customer_id=99
    )
    return [
        *lines,
        *lines[:40],
        *lines[:10],
        *near_duplicates,
        *returns,
        *returns[:5],
        undated_line,
    ]


def _generate_arrivals(rng: random.Random, history: list[Record]) -> list[Record]:
    new_product_line = line(
        stock_code="28888", quantity=700, invoice_ts=datetime(2011, 2, 20, 8)
    )
    payloads = [*_generate_lines(rng, 90), *history[:30], new_product_line]
    rng.shuffle(payloads)
    messages = [
        {
            "arrival_id": index,
            "batch_no": (-1, 0, 4)[3 * index // len(payloads)],
            "arrived_ts": datetime(2010, 12, 1) + timedelta(hours=5 * index),
            **record,
        }
        for index, record in enumerate(payloads)
    ]
    rejected_message = {**messages[0], "arrival_id": -1, "batch_no": 2, "quantity": 0}
    return [*messages, *messages[::9], rejected_message]


def _generate_series(rng: random.Random) -> dict[str, list[float]]:
    def generate_demand(max_quantity: int, sale_probability: float) -> list[float]:
        days = (PANEL_START + timedelta(offset) for offset in range(PANEL_DAYS))
        return [
            rng.randint(1, max_quantity)
            * (day.weekday() != 5 and rng.random() < sale_probability)
            for day in days
        ]

    shared_series = generate_demand(300, 0.95)
    return {
        "twin_b": shared_series,
        "twin_a": shared_series,
        "rare": generate_demand(9, 0.1),
        "lumpy": [quantity**4 for quantity in generate_demand(5, 0.3)],
        "never": [0] * PANEL_DAYS,
        "constant": [5] * PANEL_DAYS,
        "launched_in_holdout": [0] * (PANEL_DAYS - 20) + generate_demand(40, 1)[-20:],
        "retired": generate_demand(40, 1)[:100] + [0] * (PANEL_DAYS - 100),
        "one_large_sale": [0] * 50 + [700] + [0] * (PANEL_DAYS - 51),
        "one_small_sale": [0] * 3 + [1] + [0] * (PANEL_DAYS - 4),
        "on_the_cutoff": [3, 10, 17] + [0] * (PANEL_DAYS - 3),
    }


def _generate_forecasts(rng: random.Random) -> list[Record]:
    stock_codes = [
        "twin_a",
        "twin_a ",
        "twin_b",
        "rare",
        "lumpy",
        "never",
        "retired",
        "launched_in_holdout",
    ]
    forecasts = []
    for index in range(500):
        day = PANEL_START + timedelta(PANEL_DAYS + rng.randint(-62, 3))
        forecasts.append(
            {
                "forecast_id": (index - 20) ** 5,
                "stock_code": rng.choice(stock_codes),
                "sale_date": day,
                "issued_ts": datetime.combine(day, time())
                - timedelta(hours=rng.choice([-30, 0, 1, 1, 1, 200])),
                "pred_qty": rng.choice([None, NAN, -4.0, 0.0, 2.25, 17.5, 140.0]),
            }
        )
    return forecasts + forecasts[::7]


def _generate_exports() -> tuple[list[Record], list[Record]]:
    reordered_header = "Channel,Country,CustomerID,Price,InvoiceDate,Quantity,Description,StockCode,Invoice"
    # Each delivery is (file name, delivery day, header, expected row count, CSV lines).
    deliveries = [
        ("mixed.csv", 1, HEADER, len(_EXPORT_CSV_LINES), _EXPORT_CSV_LINES),
        ("resent.csv", 5, HEADER, 2, [_VALID_CSV_LINE, _VALID_CSV_LINE]),
        ("resent.csv", 3, HEADER, 1, [_VALID_CSV_LINE]),
        ("resent.csv", 9, HEADER, 4, [_VALID_CSV_LINE]),
        ("tied.csv", 2, HEADER, 1, [_VALID_CSV_LINE]),
        (
            "tied.csv",
            2,
            reordered_header,
            2,
            ["web,Pelagor,3,0.5,2011-01-01 00:00:00,6,CUP,30001,8", ""],
        ),
        ("empty.csv", 2, HEADER, 0, []),
        ("no_header.csv", 2, None, 1, [_VALID_CSV_LINE]),
        (
            "lower_case.csv",
            2,
            HEADER.replace("Price", "price").replace("Invoice,", " Invoice,"),
            None,
            [],
        ),
        ("no_count.csv", 2, HEADER, None, [_VALID_CSV_LINE]),
    ]
    files = []
    lines = [{"file_id": 99, "line_no": 1, "line_text": _VALID_CSV_LINE}]
    for file_id, (name, day, header, expected_rows, csv_lines) in enumerate(deliveries):
        values = (file_id, name, datetime(2011, 4, day), header, expected_rows)
        files.append(dict(zip(TABLES["export_files"], values, strict=True)))
        lines += [
            {"file_id": file_id, "line_no": n, "line_text": text}
            for n, text in enumerate(csv_lines, 1)
        ]
    return files, lines
