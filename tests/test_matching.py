"""Tests for fuzzy matching of technologies, job titles and headers. All typos and reworded headers are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter

import pytest

from tests.made_up_data import csv_record, make_header_rows, make_response, write_tables
from tests.support import compute_expected_result, collect_sorted_rows
from wavefold.plans.free_text.spellings import (
    group_job_titles,
    suggest_technology_rules,
)
from wavefold.plans.uploads.loading import propose_header_mapping
from wavefold.study.defaults import WAVE_HEADERS
from wavefold.study.forms import FORM_2020
from wavefold.study.roles import ROLE_KEYWORDS, assign_roles


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_technology_suggestions_match_brute_force_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = Counter(
        compute_expected_result("clean_survey", data_dir)["technology_group"]
        .drop_null()
        .to_pylist()
    )
    common_answers = [
        answer for answer, n_rows in counts.items() if n_rows * 200 >= counts.total()
    ]
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    normalized = {
        answer: answer.strip(" ").translate(lowercase_map) for answer in counts
    }

    expected = []
    for rare in counts.keys() - common_answers:
        distances = [
            (
                edit_distance(normalized[rare], normalized[common]),
                -counts[common],
                common,
            )
            for common in common_answers
        ]
        candidates = [
            match
            for match in distances
            if match[0] <= 2 and 3 * match[0] <= len(normalized[match[2]])
        ]
        if candidates:
            expected.append(
                (rare, min(candidates)[2], min(candidates)[0], counts[rare])
            )
    assert collect_sorted_rows(suggest_technology_rules(spark, data_dir)) == sorted(
        expected
    )


def test_noisy_titles_map_to_role_of_original_title(spark, tmp_path):
    roles = {
        "Backend Developer": "Software development",
        "Développeur": "Software development",
        "Data Engineer": "Data",
        "Engineering Manager": "Management",
        "QA Engineer": "Quality assurance",
        "Designer (UI, UX)": "Design",
    }
    rng = random.Random(3)

    def add_noise(title):
        pos = rng.randrange(1, 8)
        char = rng.choice(string.ascii_lowercase)
        spelling_variant = rng.choice(
            [title, title[:pos] + char + title[pos:], title[:pos] + title[pos + 1 :]]
        )
        case_variant = rng.choice(
            [spelling_variant, spelling_variant.upper(), f" {spelling_variant.lower()}"]
        )
        return case_variant + rng.choice(
            [
                "",
                " ",
                ", Security",
                " - Data",
                ' "Quality"',
                ": my manager said " + "no " * 900,
            ]
        )

    originals = {add_noise(title): title for title in roles for _ in range(25)}
    titles = [*originals, *list(roles) * 1_500, None, "", "n/a", "🚀"]
    rows = [
        make_response(FORM_2020, key, job_title=title)
        for key, title in enumerate(titles)
    ]
    data_dir = write_tables(tmp_path, survey_2020=rows)
    grouped = {
        row.job_title: row for row in group_job_titles(spark, data_dir).collect()
    }

    assert sum(row.n_rows for row in grouped.values()) == len(titles) - 1
    assert {title: grouped[title].role for title in originals} == {
        title: roles[original] for title, original in originals.items()
    }
    assert {title: grouped[title].common_title for title in originals} == originals
    assert {
        (grouped[invalid].role, grouped[invalid].common_title)
        for invalid in ("", "n/a", "🚀")
    } == {("Other", None)}


def test_common_titles_without_keyword_match_become_separate_roles(spark):
    titles = [
        *["Recruiter", "Actuary", "Chef"] * 400,
        "recruiter (EMEA)",
        "Actuery",
        "Lighthouse keeper",
    ]
    df = spark.createDataFrame([(title,) for title in titles], "job_title string")
    assert {
        row.job_title: row.role
        for row in assign_roles(df, keywords={"Kitchen": "chef|cook"}).collect()
    } == {
        **dict.fromkeys(["Recruiter", "recruiter (EMEA)"], "Recruiter"),
        **dict.fromkeys(["Actuary", "Actuery"], "Actuary"),
        "Chef": "Kitchen",
        "Lighthouse keeper": "Other",
    }


def test_small_role_set_covers_nearly_all_sample_responses(spark, medium_data):
    role_counts = (
        group_job_titles(spark, medium_data)
        .toArrow()
        .to_pandas()
        .groupby("role")
        .n_rows.sum()
    )
    assert len(role_counts) <= len(ROLE_KEYWORDS) + 1
    assert role_counts["Other"] < 0.01 * role_counts.sum()


def test_unknown_headers_are_mapped_by_text_and_column_values(
    spark, medium_data, tmp_path
):
    responses = [
        row
        for row in compute_expected_result("load_survey_csv", medium_data).to_pylist()
        if row["wave"] == 2020
    ]
    known_headers = WAVE_HEADERS[2020]
    obfuscated_fields = [
        "submitted",
        "age",
        "gender",
        "city",
        "job_title",
        "experience_years",
        "seniority",
        "technology",
    ]
    renamed_headers = {
        1: {},
        2: {
            field: f"Frage {i}"
            for i, field in enumerate(
                [*obfuscated_fields, "company_size", "vacation_days"]
            )
        },
        3: {
            field: f"{known_headers[field].upper()}?"
            for field in ("base_salary", "prev_base_salary", "bonus", "prev_bonus")
        },
    }
    rows_by_file = {
        1: responses[300:],
        2: responses[:150],
        3: responses[150:300],
        4: [],
    }
    records = []
    for file_id, rows in rows_by_file.items():
        header = [
            *{**known_headers, **renamed_headers.get(file_id, {})}.values(),
            "Language of meetings",
            "Favourite colour",
        ]
        lines = [
            header,
            *(
                [*(row[field] for field in known_headers), row["work_language"], "teal"]
                for row in rows
            ),
        ]
        wave = 2020 if file_id in renamed_headers else 2021
        records += [
            {
                "file_id": file_id,
                "record_no": record_no,
                "wave": wave,
                "csv_text": csv_record(line),
            }
            for record_no, line in enumerate(lines)
        ]
    data_dir = write_tables(
        tmp_path, survey_csv=records, wave_headers=make_header_rows()
    )

    unknown_headers = {**renamed_headers, 4: known_headers}
    expected = {
        (file_id, text): field
        for file_id, headers in unknown_headers.items()
        for field, text in headers.items()
    }
    expected |= {
        (file_id, text): None
        for file_id in rows_by_file
        for text in ("Language of meetings", "Favourite colour")
    }
    proposals = propose_header_mapping(spark, data_dir).collect()
    assert {
        (row.file_id, row.header_text): row.proposed_field for row in proposals
    } == expected


@pytest.mark.parametrize(
    ("data", "n_proposed"), [("awkward_data", 20), ("empty_data", 0)]
)
def test_proposed_fields_are_unique_per_file(spark, request, data, n_proposed):
    proposals = (
        propose_header_mapping(spark, request.getfixturevalue(data)).dropna().collect()
    )
    assert (
        len({(row.file_id, row.proposed_field) for row in proposals})
        == len(proposals)
        == n_proposed
    )
    assert all(0 < row.score <= 1 for row in proposals)
