"""Small synthetic input tables covering nulls, duplicates, hot keys and incorrectly typed values."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pledgelake.schemas import FEED_KEYS, SOURCE_CONTRACT
from pledgelake.sources.tables import INPUT_SCHEMAS

TEXTS = [
    None,
    "",
    " ",
    "plain",
    " padded\t",
    "GT 2tone",
    " pale  gold / ST ",
    "o'ring st.steel",
    "crème brûlée",
    "หนังวัว",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "cr\rlf\r\nend",
    "back\\slash\\",
    '\\"',
    "\\N",
    "#first",
    "\xa0nbsp\xa0",
    "👜",
]
BRANDS = [
    "CHANEL",
    "CHANEL",
    "HERMES",
    "HERMES",
    "hermes",
    " CHANEL",
    "Élan",
    "ÉLAN",
    "",
    " ",
    None,
]
MODELS = [
    "FLAP",
    "FLAP",
    "FLAP",
    "flap ",
    "FLAPS",
    "FLOP",
    "LAP",
    "FLPA",
    "TOTE",
    "TOTE👜",
    "T",
    "U",
    "",
    None,
]
COLORS = ["INK", "ink", " INK", "Crème", "CRÈME", "RUST", "", None]
CONDITIONS = [
    None,
    "",
    "100% New",
    "new",
    " new",
    "NEW\n",
    "99% Unused",
    "bought 1999",
    "95 – 98 ％",
    "Like New",
    "94-90% Standard",
    "not good",
    "89-80%",
    "fair",
    "84 -\t80 %",
    "79-70% (Damaged)",
    "worn",
    "69-60%",
    "59%",
    "150%",
    "90%",
    "สวยมาก",
    "x" * 3000 + " breakage 45%",
]
STAMPS = [
    None,
    "",
    " ",
    "N/A",
    " na ",
    "nan",
    "ไม่ระบุ",
    "---",
    "A",
    " e ",
    "Q",
    "B Square",
    "Square B",
    "Circle B",
    "(D) circle",
    "*C* SQURE",
    "A in square",
    "Z Square",
    "Square",
    "AX1200",
    "B12",
    "2014",
    "2014\n",
    "2014/H",
    "2008/[L]",
    "X2019Y",
    "( 2018-2019)",
    "25123456",
    "No. 25123456",
    "No. 99123456",
    "125123456 ",
    "holo 25123456",
    "Metal  Plate (2020)",
    "ปี2016",
    "ตัว A",
    "A๑",
    "B\xa0Square",
    "x_2016",
    "a b circle c square",
]
YEARS = [
    None,
    None,
    None,
    "",
    " ",
    "2023",
    "2019",
    " 2018 ",
    "2022\t",
    "21",
    "+2020",
    "-5",
    "2563",
    "0000",
    "Metal Plate",
    "UNKNOWN",
]
PRICES = [None, 0, -5, 1, 900, 1000, 1000, 1100, 1250, 1500, 2000, 40000, 2147483647]
AMOUNTS = [
    None,
    "",
    "1,250.50",
    " 1e3 ",
    ".5",
    "5.",
    "-2e3",
    "5d",
    "฿5",
    "n/a",
    "๑๒๓",
    "1_000",
    "1__0",
    "nan",
    "1e999",
    ", 7",
    "0",
]
DATES = [
    None,
    "",
    "1/12/2025",
    "01/12/2025",
    "2025-12-2",
    " 2025-12-02\xa0",
    "30/11/2025",
    "31/02/2025",
    "1/12/25",
    "2025-12-01 10:30:00",
    "1/12/2568",
    "0000-01-01",
    "1582-10-10",
]
# In the test session's time zone, one of these timestamps falls in a DST gap and another in a DST overlap.
TIMES = [
    None,
    datetime(2025, 3, 9, 2, 30, 0, 999999),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 10, 1),
]


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table_schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    contracts = [_make_contract(rng, form_id) for form_id in range(600)]
    duplicates = [
        {
            **contracts[0],
            **make_valid_contract(5),
            "contract_num": "HOUSE",
            "model": "FLAP",
        }
    ] * 300
    forms = [
        _make_form(
            rng, rng.choice([contract, _make_contract(rng, contract["form_id"])])
        )
        for contract in contracts
    ]
    return {
        "source_contracts": contracts + duplicates + contracts[:20],
        "loan_forms": forms[50:]
        + forms[60:70]
        + [_make_form(rng, _make_contract(rng, 9000 + n)) for n in range(20)],
        "contract_files": _make_contract_files(rng),
        "feed_responses": _make_feed_responses(rng),
        "feed_rows": [
            _make_feed_row(rng, arrival_id)
            for arrival_id in rng.sample(range(-50, 5000), 500)
        ],
        "feed_target": [
            _make_stored_loan(rng, key)
            for key in ["HOUSE", "house", " C1", "", *(f"C{n}" for n in range(80))]
        ],
        "sync_requests": _make_sync_requests(rng),
        "color_palette": _make_rows(
            "brand color color_segment",
            ("CHANEL", "INK", "rare"),
            ("Chanel", "ink", "classic"),
            ("HERMES", "RUST", None),
            ("HERMES", "RUST", "slow"),
            ("élan", "crème", "slow"),
            ("élan", "crème", "slow"),
            ("HERMES ", "INK", "rare"),
            (None, "INK", "rare"),
            (None, "INK", "rare"),
            ("", "", ""),
        ),
        "year_codes": _make_rows(
            "shape_type letter year",
            ("square_shape", "B", 2002),
            ("square_shape", "B", 1998),
            ("circle_shape", "C", 1981),
            ("circle_shape", "D", None),
            ("without_shape_new", "A", 2017),
            ("without_shape_old", "A", 1969),
            ("without_shape_old", "e", 1973),
            (None, None, 1),
        ),
        "mapping_documents": _make_rows(
            "document_id kind body",
            (1, "palette", '{"CHANEL": {"INK": "old"}}'),
            (
                2,
                "palette",
                json.dumps(
                    {
                        "CHANEL": {"INK": "slow", "ink": "", " INK": 'a,"b"\n'},
                        "Élan": {"": None},
                        "X": {},
                    }
                ),
            ),
            (3, "palette", '{"CHANEL": {"INK": 5}}'),
            (4, "palette", '{"CHANEL": {"INK": "cut'),
            (
                5,
                "year_codes",
                '{"square_shape": {"B": 1998, "C": 0}, "circle_shape": {"D": null}, "without_shape_new": {"A": 2017}}',
            ),
            (6, "year_codes", '{"square_shape": {"B": 3000000000}}'),
            (7, "Palette", '{"CHANEL": {"INK": "other kind"}}'),
        ),
    }


def make_valid_contract(form_id: int | None, **overrides: object) -> dict:
    """Build a priced contract that passes all validation checks, then apply ``overrides``."""
    item = {
        "brand": "CHANEL",
        "model": "TOTE",
        "sub_model": "soft",
        "color": "INK",
        "condition": "good",
    }
    price = {
        "estimate_amount": 900,
        "actual_price": 1000,
        "status": 1,
        "actualprice_status": 1,
    }
    deal = {
        "contract_num": f"C{form_id}",
        "form_id": form_id,
        "transaction_date": datetime(2025, 1, 15, 12),
    }
    return item | price | deal | overrides


def _make_rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def _make_contract_number(rng: Random) -> str | None:
    return rng.choice(
        [
            "HOUSE",
            "HOUSE",
            " HOUSE\t",
            "house",
            None,
            " ",
            *(f"C{rng.randrange(120)}" for _ in range(3)),
        ]
    )


def _make_contract(rng: Random, form_id: int | None) -> dict:
    choice = rng.choice
    typical_timestamp = datetime(2024, 10, 1, 9) + timedelta(
        days=rng.randrange(0, 450, 3)
    )
    return {
        "contract_num": _make_contract_number(rng),
        "transaction_date": choice(TIMES) if rng.random() < 0.15 else typical_timestamp,
        "form_id": choice([None, 5, 2**62]) if rng.random() < 0.05 else form_id,
        **{
            column: choice(TEXTS)
            for column in ("sub_model", "size", "hardware", "material")
        },
        "brand": choice(BRANDS),
        "model": choice(MODELS),
        "color": choice(COLORS),
        "picture_url": choice(
            [None, "", "p/no-photo.png", f"p/{rng.randrange(200)}.jpg"]
        ),
        "condition": choice(CONDITIONS),
        "year_stamp_holo_dc": choice(STAMPS),
        "product_year": choice(YEARS),
        "estimate_amount": choice(PRICES),
        "actual_price": choice([choice(PRICES), rng.randrange(800, 1600)]),
        "status": choice([1] * 10 + [0, None]),
        "actualprice_status": choice([1] * 10 + [0, None]),
    }


def _make_form(rng: Random, contract: dict) -> dict:
    choice = rng.choice
    timestamp = contract["transaction_date"]
    decimal_amount = choice(["0.49", "0.50", "-0.50", "2.50", "9999999999.99"])
    return contract | {
        "transaction_date": timestamp and timestamp.replace(tzinfo=UTC),
        "type": choice(["Bag"] * 6 + ["bag", "Watch", None]),
        "estimate_amount": choice(
            [
                contract["estimate_amount"],
                contract["estimate_amount"],
                Decimal(decimal_amount),
            ]
        ),
        "accessory_info": choice(TEXTS),
        "year_letter": choice(TEXTS),
        "duration": choice([None, 90]),
        "updated_at": choice(TIMES),
    }


def _make_feed_fields(rng: Random) -> dict:
    values_by_field = {
        "brand": BRANDS,
        "color": COLORS,
        "year": YEARS,
        "holodc": STAMPS,
        "contract_type": [None, "pledge", " pledge"],
    }
    use_valid_values = rng.random() < 0.6
    return {
        name: rng.choice(values_by_field.get(name, TEXTS)) for name in FEED_KEYS
    } | {
        "contract_no": _make_contract_number(rng),
        "approved_amount": "1,000" if use_valid_values else rng.choice(AMOUNTS),
        "transfer_date": "1/12/2025" if use_valid_values else rng.choice(DATES),
    }


def _make_pulled_at(rng: Random) -> datetime:
    return datetime(
        2025, 12, rng.choice([1, 2, 3, 9]), rng.choice([0, 3, 23]), 59, 59, 999999, UTC
    )


def _make_feed_row(rng: Random, arrival_id: int) -> dict:
    return {
        "arrival_id": arrival_id,
        "pull_id": arrival_id // 400,
        "pulled_at": _make_pulled_at(rng),
        **_make_feed_fields(rng),
    }


def _make_stored_loan(rng: Random, contract_no: str) -> dict:
    return _make_feed_fields(rng) | {
        "contract_no": contract_no,
        "model": rng.choice(MODELS),
        "approved_amount": rng.choice(
            [None, 0.0, 1000.0, 1e12, float("inf"), float("nan")]
        ),
        "transfer_date": rng.choice(
            [None, date(2020, 1, 1), date(2025, 1, 15), date(2025, 12, 1)]
        ),
        "ingested_at": datetime(2025, 11, 30, tzinfo=UTC),
    }


def _make_feed_responses(rng: Random) -> list[dict]:
    def make_body(rows: object) -> str:
        envelope = {"query_result": {"id": 1, "data": {"rows": rows}}}
        return json.dumps(
            envelope, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    def make_row() -> dict:
        fields = {
            FEED_KEYS[name]: value
            for name, value in _make_feed_fields(rng).items()
            if rng.random() < 0.9
        }
        return fields | {
            "branch": {"id": [1]},
            FEED_KEYS["size"]: rng.choice([35, 22.5, True, "MINI"]),
        }

    valid_bodies = [
        make_body([make_row() for _ in range(rng.randrange(12))]) for _ in range(25)
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"job": {}}',
        make_body(None),
        make_body({}),
        make_body([None]),
        make_body([make_row()])[:-9],
    ]
    return [
        {
            "response_id": response_id,
            "fetched_at": _make_pulled_at(rng),
            "range_start": date(2025, 12, 1),
            "range_end": date(2025, 12, 2),
            "body": body,
        }
        for response_id, body in zip(
            rng.sample(range(-5, 99), 37),
            [*valid_bodies, *invalid_bodies, make_body([]), make_body([{}])],
            strict=True,
        )
    ]


def _make_sync_requests(rng: Random) -> list[dict]:
    requests = [
        (rng.randrange(12), rng.choice([None, 5, 9001, rng.randrange(700)]))
        for _ in range(250)
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 12, 1 + request_id, tzinfo=UTC),
            "form_id": form_id,
        }
        for request_id, form_id in [*requests, (20, None), (21, 5)]
    ]


def to_csv_record(contract: dict) -> str:
    """Serialize a contract as a CSV record, writing nulls as empty fields and quoting only where needed."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(contract.get(name)) for name in SOURCE_CONTRACT.names)


def _make_contract_files(rng: Random) -> list[dict]:
    header = ",".join(SOURCE_CONTRACT.names)
    valid_record = to_csv_record(make_valid_contract(1))
    invalid_fields = [
        {"estimate_amount": "1250.5"},
        {"actual_price": "12,500", "status": " 1"},
        {"status": ""},
        {"form_id": 2**63},
        {"actual_price": 2**31},
        {"form_id": "๑"},
        {"transaction_date": "2025-02-30 10:00:00"},
        {"transaction_date": "2025-02-03"},
        {"transaction_date": "2025-02-03 10:00:00.1234567"},
        {"transaction_date": "2025-02-03 24:00:00"},
    ]
    valid_files = [
        line_ending.join(
            [
                header,
                *(to_csv_record(_make_contract(rng, form_id)) for form_id in range(15)),
            ]
        )
        + trailing_newline
        for line_ending in ("\n", "\r\n")
        for trailing_newline in ("", line_ending)
    ]
    contents = [
        *valid_files,
        valid_files[0],
        *(
            f"{header}\n{valid_record}\n{to_csv_record(make_valid_contract(2) | overrides)}\n"
            for overrides in invalid_fields
        ),
        f"{header}\n{to_csv_record(make_valid_contract(None, actual_price='+007', estimate_amount='-0'))}\r\n{valid_record}\n{valid_record}",
        *(
            f"{header}\n{valid_record}\n{tail}"
            for tail in (
                "\n",
                "a,b\n",
                f"{valid_record},extra\n",
                f'{valid_record}"open\n{valid_record}\n',
                f"{valid_record}\r",
            )
        ),
        "",
        "\n",
        header,
        f' Unit (Net)/KG ,"Year (stamp,\n""holo"")",,"",Modèle,ขนาด,Size,SIZE?,__color__,{header}\r\n{valid_record}\r\n',
    ]
    return [
        {"file_id": 40 - index, "file_name": "forms.csv", "content": content}
        for index, content in enumerate(contents)
    ]
