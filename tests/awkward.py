"""Generators for a small test dataset with many edge cases.

All data is synthetic, and much of the text is deliberately corrupted. Values are drawn from short
lists, so ties, duplicates and zero sums are common, and a third of the rows are identical.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starcube.model import BAGS, MEASURES, PRODUCT, RAW_COLUMNS, VOLUME_COLUMNS
from tests.support import HEADER, raw_row, staged_row

INF, NAN = float("inf"), float("nan")
REGIONS = [
    "Boston",
    "California",
    "boston",
    "Boston ",
    "Vélmor",
    'The "Old", Quay',
    "Ａ",
    "😀",
    "NA",
]
NEW_REGIONS = [
    "Ve\u0301lmor",
    "VELMOR",
    "Drá",
    "dra",
    "a\nb",
    "c\r\nd",
    "e\\",
    " ",
    "😀" * 50,
]
INVALID_NAMES = [None, "", "x" * 51, "😀" * 51]
CITIES = ["Chicago", "Chicago", "New York", "Los Angeles", None, None, "", "y" * 60]
DAYS = [
    date(year, month, 1) + timedelta(days)
    for year in range(2015, 2020)
    for month, days in [
        (1, 0),
        (1, 7),
        (1, 15),
        (1, 27),
        (1, 28),
        (2, 14),
        (11, 14),
        (12, 30),
    ]
]
EDGE_CASE_DATES = [
    None,
    "",
    "2017-02-30",
    "2017-1-01",
    "2017-01-01 ",
    "2017-01-01\n",
    "0000-01-01",
]
EDGE_CASE_DATES += [
    "2017/03/04",
    "03/04/2017",
    "13/01/2017",
    "2017/03-04",
    "1500-06-15",
    "2020-02-29",
]
EDGE_CASE_NUMBERS = [
    "",
    " 1",
    "1\n",
    "+1",
    "1e3",
    ".5",
    "5.",
    "1.2.3",
    "٣",
    "NaN",
    "1d",
    "-",
]
EDGE_CASE_NUMBERS += ["-0", "007"]
EDGE_CASE_NUMBERS += [
    "48.0",
    "1.005",
    "-1.005",
    "99999999.994",
    "99999999.995",
    "0.00000000000001",
]
EDGE_CASE_NUMBERS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "0" * 14 + "1",
    "0" * 15 + "1",
]
EDGE_CASE_NUMBERS += ["1.000000000000001", "999999999999999"]
EDGE_CASE_DOUBLES = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    -2.9,
    2.0**63,
    -(2.0**63),
    2.0**31,
    1e8,
    1e7,
    1e-4,
]
EDGE_CASE_DOUBLES += [0.1 + 0.2, 1.005, 1e300, 5e-324]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    extract_lines = _generate_extract_lines(rng)
    raw_rows = _generate_raw_rows(rng)
    staged_rows = _generate_staged_rows(rng)
    return {
        "extract_lines": extract_lines,
        "raw_sales": raw_rows,
        "staged_sales": staged_rows,
    } | _generate_star_tables(rng)


def _generate_star_tables(rng: random.Random) -> dict[str, list]:
    triples = [
        (1, 2, 3),
        (4, 5, 6),
        (0, 0, 0),
        (3, 2, 1),
        (-7, 7, 7),
        (2**31 - 1,) * 3,
        (1, 2, 3),
    ]
    dimension_rows = {
        "dim_date": [(day,) for day in [*DAYS, DAYS[20]]],
        "dim_product": triples,
        "dim_type": [("1",), ("0",), ("z" * 21,)],
        "dim_region": [(name,) for name in [*REGIONS, "Boston", "x" * 51]],
        "dim_bags": triples,
        "dim_city": [(name,) for name in CITIES],
    }
    prices = [
        None,
        "0",
        "-1.25",
        "1.5",
        "1.5",
        "1.51",
        "1.52",
        "1.6",
        "15",
        "99999999.99",
    ]
    volumes = [
        None,
        "0",
        "100",
        "100",
        "-100",
        "21",
        "26.99",
        "27",
        "15",
        "-0.75",
        "99999999.99",
    ]

    def generate_fact() -> tuple:
        # Foreign keys are skewed towards each dimension's second ID; the highest key is an orphan.
        sizes = (len(rows) for rows in dimension_rows.values())
        foreign_keys = [
            rng.choice([None, 4, 4, *range(2, 2 * size + 3, 2)]) for size in sizes
        ]
        return *foreign_keys, *(
            text and Decimal(text) for text in (rng.choice(prices), rng.choice(volumes))
        )

    hot_key_fact = (
        2 * DAYS.index(date(2017, 1, 1)) + 2,
        2,
        2,
        2,
        4,
        None,
        Decimal("1.5"),
        Decimal(100),
    )
    facts = [generate_fact() for _ in range(5000)]
    facts += facts[:200] + [hot_key_fact] * 2600
    rng.shuffle(facts)

    tables = {
        name: [(2 * n + 2, *row) for n, row in enumerate(rows)]
        for name, rows in dimension_rows.items()
    }
    tables["dim_bags"].append((-5, 9, 9, 9))
    tables["dim_region"].append((3, "Unused"))
    return tables | {"fact_sales": [(3 * n - 50, *row) for n, row in enumerate(facts)]}


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    edge_values = dict.fromkeys(
        (*PRODUCT.key, *BAGS.key, *MEASURES, "total_bags"), [None, *EDGE_CASE_NUMBERS]
    )
    edge_values |= {
        "sale_date": EDGE_CASE_DATES,
        "region_name": INVALID_NAMES,
        "type_encoded": [None, "", "t" * 21],
    }
    rows = []
    for _ in range(1500):
        batch_id = rng.choice([-3, 0, 1, 2, 7, 40])
        row = staged_row(
            batch_id=batch_id,
            staged_at=datetime(2020, 3, 8, 2, 30) + timedelta(batch_id),
            sale_date=rng.choice(DAYS[14:26]).isoformat(),
            region_name=rng.choice(REGIONS + NEW_REGIONS),
            type_encoded=rng.choice("00112"),
            plu_code_4046=rng.choice(["1", "1", "01", "8"]),
            total_volume=rng.choice(["100", "100.00", "-100", "0.125"]),
            city_name=rng.choice([*CITIES, "Newtown"]),
        )
        if batch_id > 0 and rng.random() < 0.6:
            columns_to_corrupt = rng.sample(sorted(edge_values), rng.randint(1, 2))
            row |= {name: rng.choice(edge_values[name]) for name in columns_to_corrupt}
        rows.append(row)
    invalid_row = staged_row(batch_id=41, sale_date=None)
    return (
        rows
        + [staged_row(batch_id=rng.choice([0, 7])) for _ in range(3000)]
        + [invalid_row]
    )


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    edge_values = dict.fromkeys(VOLUME_COLUMNS, EDGE_CASE_DOUBLES) | {
        "row_no": [None, 2**62, 2**62 + 1, -1],
        "sale_date": EDGE_CASE_DATES,
        "average_price": EDGE_CASE_DOUBLES,
        "type_name": [None, "", "Organic", "organic ", "NaN", "Ａ", "😀"],
        "sale_year": [None, 2015, 2016, -1],
        "region_name": INVALID_NAMES,
    }
    rows = []
    for _ in range(1500):
        day = rng.choice(DAYS[:28])
        rare_type = "early" if day.year == 2015 else "bulk"
        row = raw_row(
            row_no=rng.randrange(3),
            sale_date=day.strftime(rng.choice(["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"])),
            sale_year=day.year,
            type_name=rng.choice(["organic", "conventional", rare_type]),
            region_name=rng.choice(REGIONS + NEW_REGIONS),
        )
        columns_to_corrupt = rng.sample(RAW_COLUMNS, rng.randrange(3))
        rows.append(
            row | {name: rng.choice(edge_values[name]) for name in columns_to_corrupt}
        )
    return (
        rows
        + [raw_row()] * 700
        + [raw_row(average_price=price) for price in EDGE_CASE_DOUBLES]
    )


def _generate_extract_lines(rng: random.Random) -> list[tuple]:
    columns = HEADER.split(",")
    valid_values = dict(zip(columns, map(str, raw_row().values()), strict=True))
    edge_values = [
        t
        for t in EDGE_CASE_NUMBERS + EDGE_CASE_DATES + REGIONS
        if t is not None and "\n" not in t
    ]
    edge_values += [
        "#N/A N/A",
        "null",
        "na",
        "2015",
        "2015.0",
        "02015",
        '"',
        '""',
        ",",
        '",',
        "w" * 20_000,
    ]

    def to_csv_line(fields: list[str]) -> str:
        unquoted_mask = [
            rng.random() < 0.9 and not set('",') & set(field) for field in fields
        ]
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(
            raw if is_unquoted else quoted
            for raw, quoted, is_unquoted in zip(
                fields, quoted_fields, unquoted_mask, strict=True
            )
        )

    def make_record(header: list[str], **overrides: str) -> str:
        return to_csv_line(
            [(valid_values | overrides).get(name, "extra") for name in header]
        )

    def make_corrupt_record(header: list[str]) -> str:
        line = make_record(header, **{rng.choice(header): rng.choice(edge_values)})
        return rng.choice(
            [line] * 12 + ["", " ", line + ",", line + '"', '"a"b' + line, line[:25]]
        )

    headers = [columns, columns[::-1], [*columns, "note", "Date"]]
    headers += [columns[1:], ["region", *columns], ["", ""]]
    files = [
        [to_csv_line(header), *(make_corrupt_record(header) for _ in range(250))]
        for header in headers
    ]
    record_a = make_record(columns)
    record_b = make_record(columns, type="conventional", region='A, "B"')
    files += [
        [HEADER, record_a, record_b],
        ["", HEADER, "", record_a, record_b, ""],
        [HEADER, record_b, record_a],
        [HEADER, record_a],
    ]
    files += [
        [HEADER],
        [HEADER],
        [""],
        ["", ""],
        ['"' + HEADER, record_a],
        [HEADER, record_a, HEADER],
    ]
    files += [
        [HEADER, record_a, make_record(columns, **overrides)]
        for overrides in (
            {"year": "2015.0", "Date": "never", "4046": "many"},
            {"region": "NA", "Date": "never"},
            {"Date": "02/30/2017", "4046": "many"},
            {"year": "2017.0"},
            {"year": "2147483648"},
            {"": "first", "Total Volume": "-2.9"},
        )
    ]
    files += [[HEADER, *[record_a] * 3000]]
    rows = [
        (5 * file_index, 7 * line_index - 3, line)
        for file_index, lines in enumerate(files)
        for line_index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows
