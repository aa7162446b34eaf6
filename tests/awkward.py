"""Small edge-case tables with many nulls, ties, duplicates and boundary values.

All data, including the corrupted text, is synthetic. Values are drawn from short lists so that key
collisions and ties occur far more often than in real sales data.
"""

import csv
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.samples import (
    format_csv_line,
    day,
    make_delivery,
    record,
    staged,
    stored,
    write_extracts,
)
from tillhouse.functions.records import MISSING_MARKERS
from tillhouse.reports.selections import FIELD_SETS
from tillhouse.schemas import RECORD_FIELDS

EDGE_CASE_DATES = [
    date(2023, 1, 31),
    date(2023, 2, 28),
    date(2024, 1, 31),
    date(2024, 2, 29),
    *(date(2024, 12, 27) + timedelta(days) for days in range(9)),
    date(2025, 3, 1),
]
COMMON_VALUES = dict(
    branch=["A", "B"],
    city=["Ashford", "Élan, Old", "😀ville"],
    customer_type=["Member", "Normal"],
    gender=["Female", "Male"],
    product_line=["Tea", '12" pans'],
    payment_method=["Cash", "Card"],
)
RARE_TEXT_VALUES = dict(
    branch=["AB", "", "😀", "ABCDE"],
    city=[
        "ASHFORD",
        " Ashford  ",
        "Ashfort",
        "Ashport",
        "Sahford",
        "ville",
        "Ａville",
        "",
        "a:",
        ":a",
        "c" * 51,
    ],
    customer_type=["member", "m" * 20, "m" * 21],
    gender=["Male ", "g" * 11],
    product_line=["tea", "é" * 50, "p" * 51],
    payment_method=["", "😀" * 20, "c" * 21],
)
RARE_NUMERIC_VALUES = dict(
    unit_price=[
        "10.005",
        "10.01",
        "10.004999",
        "99999999.994",
        "99999999.995",
        "0",
        "-1",
    ],
    quantity=[0, -1, -2, -(2**31), 2**31 - 1],
    total=[
        "26.145",
        "-26.145",
        "-0.001",
        "99999999.995",
        "999999999999.999999",
        "-99999999.994",
    ],
    tax_5_percent=["100000000"],
    cogs=["-100000000"],
    gross_margin_percentage=["999.995", "-999.994", "100000000"],
    gross_income=["999.995", "-999.995", "999.994"],
    rating=["99.94", "99.95", "-99.95", "10", "1", "0.99"],
)
INVALID_TIMES = ["24:00:00", "9:05:00", "09:05", "09:05:00\n", "09:60:00", ""]
VALID_FIELD_VARIANTS = dict(
    invoice_id=["i" * 20, "i" * 21, "na", " ", "#1"],
    branch=["AB", "😀"],
    city=['"', '""', 'a,"b",', "\\", " x ", "none"],
    product_line=["p" * 51, "é" * 100],
    unit_price=["10.0", "010", "10.005", "99999999.995"],
    quantity=["02", "-0", "999999999"],
    total=["21.000", "-26.145", "9" * 20 + "." + "9" * 18, "-0." + "0" * 17 + "1"],
    sale_date=["01/05/2025", "2/29/2024", "1/1/1678", "12/31/2261"],
    sale_time=["09:05", "9:5", "0:00", "23:59"],
    rating=["99.95"],
)
MALFORMED_VALUES = dict(
    invoice_id=["i" * 51],
    branch=["ABCDEF"],
    gender=["😀" * 11],
    quantity=["2.0", "+2", " 2", "1234567890", "٢"],
    total=["1.", ".5", "1e3", "1,5", "1" * 21, "0." + "1" * 19, "x" * 3000],
    sale_date=[
        "2/29/2025",
        "13/1/2025",
        "0/1/2025",
        "12/31/1677",
        "1/1/2262",
        "2025-01-05",
        "1/5/25",
    ],
    sale_time=["24:00", "9:60", "9:05:00", "905", "009:05"],
)


def write_edge_case_extracts(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    return write_extracts(
        output_dir,
        export_lines=_generate_export_lines(rng),
        sales_raw=_generate_raw_records(rng),
        sales_data=_generate_staging_rows(rng),
        till_feed=generate_edge_case_deliveries(rng),
        nds_sales=_generate_stored_sales(rng),
        mark_selections=_generate_marks(rng),
        **_generate_dimensions(rng),
        till_backlog=generate_edge_case_deliveries(rng),
        fact_sales={
            sale["invoice_id"]: sale
            for sale in _generate_stored_sales(rng)
            if sale["invoice_id"]
        }.values(),
        **dict(
            zip(
                ("dim_customer", "dim_product", "dim_branch", "dim_date"),
                _generate_dimensions(rng).values(),
            )
        ),
    )


def generate_edge_case_deliveries(rng: Random) -> list[dict]:
    midnight = datetime(2026, 2, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    offsets = [
        timedelta(hours=hours)
        for hours in (-900, -168, -24, -1, -0.5, 0, 0.5, 1, 24, 168, 700)
    ]
    timestamps = [
        midnight + offset + micros * microsecond
        for offset in offsets
        for micros in (-1, 0, 0, 0, 1)
    ]
    rows = []
    for delivery_id in rng.sample(range(10_000), 700):
        if rows and rng.random() < 0.25:
            sale = rng.choice(rows)
        else:
            invoice_no = 300 if rng.random() < 0.25 else rng.randrange(250, 550)
            sale = _generate_sale(
                rng, make_delivery(0, _maybe_null(rng, f"S{invoice_no}"))
            )
            sale["sold_at"] = _maybe_null(rng, rng.choice(timestamps))
        delivery_fields = dict(
            delivery_id=delivery_id,
            received_at=rng.choice(timestamps),
            is_void=rng.random() < 0.1,
        )
        rows.append(sale | delivery_fields)
    return _add_duplicates(rng, rows)


def _generate_sale(rng: Random, base_row: dict) -> dict:
    common_values = dict(
        COMMON_VALUES,
        unit_price=["10", "10", "2.5"],
        quantity=[2, 2, 1, -2],
        total=["21", "0.1", "0.2", "5.255"],
    )
    sale = base_row | {
        column: rng.choice(choices) for column, choices in common_values.items()
    }
    return _corrupt_fields(
        rng,
        sale,
        {
            c: [*choices, None]
            for c, choices in (RARE_TEXT_VALUES | RARE_NUMERIC_VALUES).items()
        },
        0.04,
    )


def _generate_staging_rows(rng: Random) -> list[dict]:
    rows = []
    for invoice_id in ["", "i" * 21, *(f"S{invoice_no}" for invoice_no in range(400))]:
        datetime_fields = dict(
            sale_date=rng.choice(
                [EDGE_CASE_DATES[4], EDGE_CASE_DATES[-2], date(2025, 10, 1)]
            ),
            sale_time=rng.choice(["09:00:00", "09:02:00", "09:04:01"]),
        )
        rare_values = dict(
            sale_date=[*EDGE_CASE_DATES, None], sale_time=[*INVALID_TIMES, None]
        )
        rows.append(
            _corrupt_fields(
                rng,
                _generate_sale(rng, staged(invoice_id, **datetime_fields)),
                rare_values,
                0.15,
            )
        )
    return rows


def _generate_dimensions(rng: Random) -> dict[str, list[dict]]:
    customers = [
        (customer_type, gender)
        for customer_type in COMMON_VALUES["customer_type"]
        for gender in COMMON_VALUES["gender"]
    ]
    customers += [("Member", None), (None, "Male"), ("Normal", "Male "), customers[0]]
    products = [
        (line, price)
        for line in COMMON_VALUES["product_line"]
        for price in ("10", "2.5", "10.01")
    ]
    products += [
        ("p" * 51, "10"),
        (None, "10"),
        (None, "3"),
        ("Tea", None),
        ("Gift", "0"),
        ("Tea", "10"),
    ]
    branches = [
        (code, city)
        for code in COMMON_VALUES["branch"]
        for city in COMMON_VALUES["city"]
    ]
    branches += [
        ("AB", "Ashford"),
        (None, "Ashford"),
        ("A", None),
        ("", "Ａville"),
        branches[0],
    ]
    for members in (customers, products, branches):
        rng.shuffle(members)
    dates = [
        day(date_id, full_date)
        for date_id, full_date in enumerate(
            [*EDGE_CASE_DATES, EDGE_CASE_DATES[2], EDGE_CASE_DATES[5]], start=2
        )
    ]
    return dict(
        nds_customers=[
            dict(customer_id=n, customer_type=customer_type, gender=gender)
            for n, (customer_type, gender) in enumerate(customers)
        ],
        nds_products=[
            *(
                dict(product_id=n, product_line=line, unit_price=price)
                for n, (line, price) in enumerate(products)
            ),
            dict(product_id=-5, product_line="Never sold", unit_price="1"),
        ],
        nds_branches=[
            *(
                dict(branch_id=n, branch_code=code, city=city)
                for n, (code, city) in enumerate(branches)
            ),
            dict(branch_id=-5, branch_code="Z", city="Never opened"),
        ],
        nds_dates=[
            dict(date_id=0, month_no=1),
            day(1, EDGE_CASE_DATES[3]) | {"month_no": 1},
            *dates,
        ],
    )


def _generate_stored_sales(rng: Random) -> list[dict]:
    rare_values = dict(
        sale_time=INVALID_TIMES,
        quantity=[0, -2, 2**31 - 1],
        total=["-21", "0", "99999999.99", "500", "21.01", "21.02"],
        tax_5_percent=["1.01", "1.02"],
        cogs=["0"],
        gross_margin_percentage=["5.01", "5.02"],
        gross_income=["1000", "-999.99", "5.01"],
        rating=["99.9"],
        invoice_id=["", "i" * 21],
        **dict.fromkeys(["customer_id", "product_id", "branch_id", "date_id"], [99]),
        payment_method=["cash"],
    )
    rows = []
    for _ in range(500):
        branch_id = min(rng.randrange(11), rng.randrange(11))
        income, margin = rng.choice([("5", "25"), ("5", "25"), ("25", "5")])
        sale = stored(
            f"S{rng.randrange(300, 1500)}",
            customer_id=rng.randrange(8),
            product_id=rng.randrange(12),
            branch_id=branch_id,
            date_id=rng.choice(
                [
                    date_id
                    for date_id in range(18)
                    if not 0 <= date_id - branch_id * 2 < 6
                ]
            ),
            quantity=rng.randrange(1, 4),
            total=rng.choice(["21", "21", "20.10", "20.20", "20.30"]),
            rating=rng.choice(["7.5", "2.5"]),
            gross_income=income,
            gross_margin_percentage=margin,
        )
        rows.append(
            _corrupt_fields(
                rng,
                sale,
                {column: [*choices, None] for column, choices in rare_values.items()},
                0.05,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_marks(rng: Random) -> list[dict]:
    field_values = dict(
        COMMON_VALUES,
        branch_code=["A"],
        customer_flag=[True, False],
        month_no=[1, 12],
        day_no=[31, 2],
    )
    rows = [
        dict(
            selection_id=rng.randrange(25),
            field_set=rng.choice([*FIELD_SETS] * 4 + ["everything", "unknown"]),
        )
        | {
            field: _maybe_null(rng, rng.choice(choices))
            for field, choices in field_values.items()
        }
        for _ in range(50)
    ]
    return _add_duplicates(rng, rows)


def _generate_record(rng: Random, invoice_id: str, malformed_rate: float) -> dict:
    fields = _corrupt_fields(rng, record(invoice_id), VALID_FIELD_VARIANTS, 0.06)
    fields = _corrupt_fields(rng, fields, MALFORMED_VALUES, malformed_rate)
    return _corrupt_fields(
        rng, fields, dict.fromkeys(RECORD_FIELDS, [*MISSING_MARKERS, None]), 0.01
    )


def _generate_raw_records(rng: Random) -> list[dict]:
    rows = [_generate_record(rng, f"R{rng.randrange(500)}", 0.03) for _ in range(500)]
    return _add_duplicates(
        rng, [*rows, record("R-newline", total="21\n"), dict.fromkeys(RECORD_FIELDS)]
    )


def _generate_export_lines(rng: Random) -> list[dict]:
    file_names = [
        "001",
        "1",
        "_a.csv",
        ".b",
        "a b+c%20.csv",
        "x/y=z*",
        "é.csv",
        "😀.csv",
        "Ａ.csv",
        "Z.csv",
        "z.csv",
        "",
    ]
    files = {}
    for name in file_names:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        files[name] = [
            format_csv_line(_generate_record(rng, f"E{len(files)}-{n}", 0), quoting)
            for n in range(20)
        ]
        files[name] += [
            "",
            " ",
            "short,line",
            ",,,",
            format_csv_line(record("NA", total="malformed but dropped")),
        ]
    (
        extra_field_file,
        trailing_comma_file,
        malformed_file,
        duplicate_key_file,
        *overlapping_files,
    ) = rng.sample(file_names, 7)
    files[extra_field_file].append(format_csv_line(record("NA")) + ",18th")
    files[trailing_comma_file].append(format_csv_line(record("E-comma")) + ",")
    files[malformed_file] += [
        format_csv_line(record("E-bad", sale_date="2/30/2025")),
        format_csv_line(record("E-in-unsound")),
    ]
    files[duplicate_key_file] += [format_csv_line(record("E-twice"))] * 2
    for name, shared_ids in zip(
        sorted(overlapping_files), (["E-a", "E-in-unsound"], ["E-a", "E-b"], ["E-b"])
    ):
        files[name] += [
            format_csv_line(record(invoice_id)) for invoice_id in shared_ids
        ]
    files["only-header.csv"] = []
    files["я" * 100 + ".csv"] = files["я" * 3000] = [
        format_csv_line(record("E-long-name"))
    ]
    files["countless-fields.csv"] = ["," * 50_000, '"a",' * 50_000]
    return [
        dict(file_name=name, line_no=line_no, line_text=line)
        for name, lines in files.items()
        for line_no, line in enumerate(
            [rng.choice(["", "﻿A,B", format_csv_line(record("E-header"))]), *lines],
            start=1,
        )
    ]


def _corrupt_fields(
    rng: Random, row: dict, replacements: dict[str, list], probability: float
) -> dict:
    return row | {
        column: rng.choice(choices)
        for column, choices in replacements.items()
        if rng.random() < probability
    }


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.04 else value


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows
