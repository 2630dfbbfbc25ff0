"""Synthetic input tables for tests, including many deliberately malformed answers."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wavefold.study.defaults import WAVE_HEADERS, default_rules
from wavefold.study.forms import (
    FEED_FORM,
    FORM_2018,
    FORM_2019,
    FORM_2020,
    FORMS,
    QUESTIONS,
    WaveForm,
)

FEED_START = datetime(2021, 3, 16, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "None",
        "null",
        "NaN",
        " padded ",
        "\ttabbed",
        "no break",
        "#N/A",
        "=1+1",
        "\\N",
    ),
    *(
        '"',
        '""',
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        ",",
        "two\nlines",
        "cr\ronly",
        "cr\r\nlf",
        "ends\n",
    ),
    *("Köln", "Köln", "開発者", "🚀", "ｗide", "﻿mark", "x" * 5_000, 'a,"b"\n' * 800),
]
EDGE_CASE_NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -1.0,
    0.5,
    -0.5,
    17.9,
    50.0,
    50.9,
    51.0,
    2.0**31 - 0.5,
    2.0**31,
]
EDGE_CASE_PAY = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -1.0,
    -10_000.0,
    69_999.99,
    70_000.0,
    499_999.0,
    500_000.0,
    500_000.01,
    8.9e9,
]
EDGE_CASE_NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        " 7 ",
        "+3",
        "-2.7",
        ".5",
        "4.",
        ".",
        "1e1",
        "1E+1",
        "1e",
        "50",
        "50.9",
        "51",
        "1e12",
        "1e999",
    ),
    *(
        "1,5",
        "5d",
        "5f",
        "0x10",
        "1_000",
        "10%",
        "NaN",
        "inf",
        "Infinity",
        "٧",
        "7\n",
        "\t7",
        "7 ",
        "1 2",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "31/02/2020 10:00:00",
        "29/02/2020",
        "29.02.2019",
        "1/2/2020 9:00:00",
        "2020-11-16 00:00:00",
    ),
    *(
        "11/16/2020",
        "16.11/2020 x",
        "16-11-2020",
        " 16/11/2020",
        "00/11/2020",
        "16/11/0000",
        "16/11/20201",
    ),
]
EDGE_CASE_ANSWERS = {
    "submitted": EDGE_CASE_TIMESTAMPS,
    "age": [None, 0, -1, 5, 17, 18, 1987],
    "gender": [None, "", "Diverse", "male", "Male ", "T", "y"],
    "seniority": [None, "", "senior", "Intern", "Lead "],
    "company_size": [
        None,
        "",
        "None",
        "50-1000",
        "1000+ ",
        *(f"about {size}" for size in range(100, 900, 50)),
    ],
    "company_type": [None, "", "agency", "Other"],
    "technology": [
        *EDGE_CASE_TEXTS,
        "Ml/python",
        "python python ",
        "Pyrhon/pythin",
        "Jav",
        "Jaav",
        " JAVA ",
        "Pÿthön",
    ],
}


def get_storage_type(form: WaveForm, question: str) -> pa.DataType:
    if QUESTIONS[question] == "string" or question in form.free_text_numbers:
        return pa.string()
    return pa.int32() if question == "age" and form is not FORM_2019 else pa.float64()


def _wave_fields(form: WaveForm) -> list[tuple[str, pa.DataType]]:
    return [
        *(
            (name, get_storage_type(form, question))
            for question, name in form.columns.items()
        ),
        ("remarks", pa.string()),
    ]


SCHEMAS = {
    **{
        form.table: pa.schema([("response_id", pa.int64()), *_wave_fields(form)])
        for form in FORMS
    },
    "response_feed": pa.schema(
        [
            ("delivery_id", pa.int64()),
            ("response_id", pa.int64()),
            ("saved_at", pa.timestamp("us", "UTC")),
            *_wave_fields(FEED_FORM),
        ]
    ),
    "survey_csv": pa.schema(
        {
            "file_id": "int64",
            "record_no": "int64",
            "wave": "int32",
            "csv_text": "string",
        }
    ),
    "wave_exports": pa.schema(
        {"block_id": "int64", "wave": "int32", "block_text": "string"}
    ),
    "wave_headers": pa.schema(
        {"wave": "int32", "field_name": "string", "header_text": "string"}
    ),
    "technology_rules": pa.schema(
        {
            "rule_id": "int64",
            "whole_value": "bool",
            "old_text": "string",
            "new_text": "string",
        }
    ),
}


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every input table as a Parquet directory. Tables not in ``rows`` are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, rows.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_response(form: WaveForm, response_id: int, **answers: object) -> dict:
    """Build a row for the form's table. Defaults pass the cohort filters; ``answers`` overrides them by canonical name."""
    defaults = {
        "submitted": f"16/11/{form.wave} 09:00:00",
        "age": 30,
        "gender": "Male",
        "city": "Aldby",
        "experience_years": 5,
        "seniority": "Senior",
        "company_size": "1000+",
        "company_type": "Product",
        "base_salary": 60_000.0,
    }
    row = {"response_id": response_id}
    for question, name in form.columns.items():
        value = {**defaults, **answers}.get(question)
        row[name] = (
            str(value)
            if value is not None and get_storage_type(form, question) == pa.string()
            else value
        )
    return row


def version(delivery_id: int, response_id: int, hour: float, **answers: object) -> dict:
    """Build a response feed row saved ``hour`` hours after ``FEED_START``."""
    saved_at = FEED_START + timedelta(hours=hour)
    return {
        "delivery_id": delivery_id,
        "saved_at": saved_at,
        **make_response(FEED_FORM, response_id, **answers),
    }


def csv_record(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_header_rows() -> list[dict]:
    return [
        {"wave": wave, "field_name": field, "header_text": text}
        for wave, headers in WAVE_HEADERS.items()
        for field, text in headers.items()
    ]


def random_answers(rng: random.Random, form: WaveForm, odd_share: float = 0.12) -> dict:
    """Generate answers where pay correlates with experience. Each is an edge case with probability ``odd_share``."""
    years = rng.randrange(25)
    salary = 40_000.0 + 2_500 * years + 500 * rng.randrange(30)
    answers = {
        "submitted": f"{rng.randrange(10, 14)}/12/{form.wave} 10:{rng.randrange(10, 60)}:00",
        "age": 21 + years + rng.randrange(8),
        "gender": rng.choice(
            ["M", "M", "F"] if form is FORM_2018 else ["Male", "Male", "Female"]
        ),
        "city": rng.choice(
            ["Aldby", "Aldby", "Brinvik", "Corford", f"Town {rng.randrange(60)}"]
        ),
        "job_title": rng.choice(
            ["Software Engineer", "Data Scientist", "Tester", 'Manager, "Platform"']
        ),
        "experience_years": years,
        "seniority": ["Junior", "Middle", "Senior", "Lead", "Principal", "Head"][
            (years + rng.randrange(5)) // 5
        ],
        "work_language": rng.choice(["English", "English", "German"]),
        "company_size": rng.choice(
            ["up to 10", "10-50", "11-50", "50-100", "51-100", "100-1000", "1000+"]
        ),
        "company_type": rng.choice(
            [
                "Product",
                "Product",
                "Startup",
                "Bank",
                "University",
                "Agency",
                "Outsource",
            ]
        ),
        "base_salary": salary,
        "prev_base_salary": salary - rng.choice([0, 0, 3_000, 4_321.5, -2_000]),
        "vacation_days": rng.randrange(24, 31),
        "technology": rng.choice(
            [
                "Python",
                "python ",
                "Java",
                "java",
                "JS",
                "C",
                "C#",
                "TypeScript",
                "golang",
            ]
        ),
        **{
            name: rng.choice([None, 0, 1_000, 7_500.5])
            for name in ("bonus", "stocks", "prev_bonus", "prev_stocks")
        },
    }
    for question in form.columns:
        if rng.random() < odd_share:
            answers[question] = rng.choice(_get_edge_case_answers(form, question))
    return answers


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case tables with duplicates (a third of one wave) and a hot response key (a third of the feed)."""
    rng = random.Random(7)
    tables = {
        form.table: [
            make_response(form, 3 * i - 30, **random_answers(rng, form))
            for i in range(600)
        ]
        for form in FORMS
    }
    tables["survey_2019"] += [
        make_response(FORM_2019, 2**40 + i, job_title=None) for i in range(300)
    ]
    tables["survey_2020"] += [
        {**row, "response_id": row["response_id"] + 1}
        for row in tables["survey_2020"][:40]
    ]
    signed_zero_rows = [
        make_response(FORM_2018, 5_000 + i, prev_base_salary=zero)
        for i, zero in enumerate([0.0, -0.0])
    ]
    tables["survey_2018"] += signed_zero_rows

    feed = [
        version(
            i,
            rng.choice([6, rng.randrange(90), 5_000 * i]),
            rng.randrange(120),
            **answers,
        )
        for i, answers in enumerate(random_answers(rng, FEED_FORM) for _ in range(500))
    ]
    feed += rng.sample(feed, 50)
    rng.shuffle(feed)

    chained_rules = [
        (40, False, "", "never"),
        (41, True, "Go", "Golang"),
        (42, True, "Golang", "$1\\"),
        (43, True, "", "?"),
    ]
    rule_columns = SCHEMAS["technology_rules"].names
    rules = [
        dict(zip(rule_columns, rule, strict=True))
        for rule in reversed([*default_rules(), *chained_rules])
    ]
    config_tables = {"wave_headers": make_header_rows(), "technology_rules": rules}
    return {
        **tables,
        **config_tables,
        "response_feed": feed,
        "survey_csv": _make_edge_case_uploads(rng),
    }


def _get_edge_case_answers(form: WaveForm, question: str) -> list:
    if question in EDGE_CASE_ANSWERS:
        return EDGE_CASE_ANSWERS[question]
    if QUESTIONS[question] == "string":
        return EDGE_CASE_TEXTS
    if get_storage_type(form, question) == pa.string():
        return EDGE_CASE_NUMERIC_STRINGS
    return (
        EDGE_CASE_NUMBERS
        if question in ("experience_years", "vacation_days")
        else EDGE_CASE_PAY
    )


def _make_edge_case_uploads(rng: random.Random) -> list[dict]:
    def make_upload(
        form: WaveForm,
        n_records: int,
        extra_headers: tuple = (),
        quoting: int = csv.QUOTE_MINIMAL,
    ) -> list[str]:
        questions = rng.sample(list(form.columns), len(form.columns))
        header = csv_record(
            [*(WAVE_HEADERS[form.wave][name] for name in questions), *extra_headers],
            quoting,
        )
        records = []
        for _ in range(n_records):
            answers = random_answers(rng, form)
            extra_values = [rng.choice(["", "+7", "2147483648"]) for _ in extra_headers]
            records.append(
                csv_record(
                    [*(answers[name] for name in questions), *extra_values], quoting
                )
            )
        malformed = [
            "",
            ",",
            f"{header},more",
            f'{header},"open',
            f'"a"b,{header}',
            f'a"b,{header}',
            f"a\nb,{header}",
        ]
        return [header, *records, *malformed, *records[:2]]

    base_upload = make_upload(FORM_2020, 5)
    files = [
        (2018, make_upload(FORM_2018, 60)),
        (2019, make_upload(FORM_2019, 60, quoting=csv.QUOTE_ALL)),
        (
            2020,
            make_upload(
                FORM_2020,
                200,
                extra_headers=("Age", "", 'Notes, e.g. "x"', "Notes", "Notes"),
            ),
        ),
        (2020, [base_upload[0].replace("Position ", "Position"), *base_upload[1:]]),
        (
            2020,
            [
                base_upload[0].replace("Age", "Alter").replace("City", "Q. City"),
                *base_upload[1:],
            ],
        ),
        (
            2020,
            [
                f"age,{base_upload[0].replace('Age', 'Age?')},City?",
                *(f"7,{text},x" for text in base_upload[1:]),
            ],
        ),
        (2021, make_upload(FORM_2020, 5)),
        (2018, ['"Timestamp,Age', "a,b"]),
        (2018, ["", ""]),
        (2019, make_upload(FORM_2019, 0)[:1]),
        (2018, [None, *make_upload(FORM_2018, 3)[1:]]),
    ]
    # Only the header record's wave should be used, so data records deliberately get an incorrect one.
    return [
        {
            "file_id": file_id,
            "record_no": record_no,
            "wave": 1999 if record_no else wave,
            "csv_text": text,
        }
        for file_id, (wave, records) in enumerate(files)
        for record_no, text in enumerate(records)
        if text is not None
    ]
