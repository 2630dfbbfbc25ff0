"""The questions of the salary survey, and the column that holds each of them in each year's table.

To add a wave, add its ``WaveForm`` to ``FORMS``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

RESPONSE_KEY = ("wave", "response_id")

# Every question's shared name, and the type that its answers are read as.
QUESTIONS = {
    "submitted": "string",
    "age": "double",
    "gender": "string",
    "city": "string",
    "job_title": "string",
    "experience_years": "double",
    "seniority": "string",
    "work_language": "string",
    "company_size": "string",
    "company_type": "string",
    "base_salary": "double",
    "bonus": "double",
    "stocks": "double",
    "prev_base_salary": "double",
    "prev_bonus": "double",
    "prev_stocks": "double",
    "vacation_days": "double",
    "technology": "string",
}
NUMERIC_QUESTIONS = tuple(
    name for name, data_type in QUESTIONS.items() if data_type == "double"
)
INTEGER_QUESTIONS = ("age", "experience_years", "vacation_days")


@dataclass(frozen=True, eq=False)
class WaveForm:
    """One year's form: its table, and the column for each question that it asks.

    ``free_text_numbers`` are the number questions for which it accepts any text, and ``integers`` those
    that its table stores without a fraction.
    """

    wave: int
    table: str
    columns: Mapping[str, str]
    free_text_numbers: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    has_prev_total: bool = True


FORM_2018 = WaveForm(
    wave=2018,
    table="survey_2018",
    columns={
        "submitted": "timestamp_text",
        "age": "age",
        "gender": "gender",
        "city": "city",
        "job_title": "job_position",
        "experience_years": "years_of_experience",
        "seniority": "your_level",
        "work_language": "work_language",
        "company_size": "company_size",
        "company_type": "company_type",
        "base_salary": "current_salary",
        "prev_base_salary": "salary_one_year_ago",
    },
    integers=("age",),
    # The one salary of this form is taken as total pay, but last year's total counts as unknown.
    has_prev_total=False,
)

FORM_2019 = WaveForm(
    wave=2019,
    table="survey_2019",
    columns={
        "submitted": "zeitstempel",
        "age": "age",
        "gender": "gender",
        "city": "city",
        "job_title": "position_without_seniority",
        "experience_years": "years_of_experience",
        "seniority": "seniority_level",
        "work_language": "work_language",
        "company_size": "company_size",
        "company_type": "company_type",
        "base_salary": "yearly_salary",
        "bonus": "yearly_bonus",
        "stocks": "yearly_stocks",
        "prev_base_salary": "prev_yearly_salary",
        "prev_bonus": "prev_yearly_bonus",
        "prev_stocks": "prev_yearly_stocks",
        "vacation_days": "vacation_days",
        "technology": "technology",
    },
)

FORM_2020 = WaveForm(
    wave=2020,
    table="survey_2020",
    columns={
        "submitted": "timestamp_text",
        "age": "age",
        "gender": "gender",
        "city": "city",
        "job_title": "job_position",
        "experience_years": "total_years_of_experience",
        "seniority": "seniority_level",
        "work_language": "work_language",
        "company_size": "company_size",
        "company_type": "company_type",
        "base_salary": "yearly_salary_eur",
        "bonus": "bonus_and_stocks",
        "prev_base_salary": "prev_annual_salary",
        "prev_bonus": "prev_bonus_and_stocks",
        "vacation_days": "vacation_days",
        "technology": "technology",
    },
    free_text_numbers=("experience_years", "bonus", "prev_bonus", "vacation_days"),
    integers=("age",),
)

FORMS = (FORM_2018, FORM_2019, FORM_2020)
WAVES = tuple(form.wave for form in FORMS)

# The form that is still open: the feed delivers its late and edited responses.
FEED_FORM = FORM_2020
VERSION_KEY = ("delivery_id", "response_id", "saved_at")


def forms_with_question(question: str) -> tuple[WaveForm, ...]:
    """The forms that have a question, so that jobs about it need not open the other tables."""
    return tuple(form for form in FORMS if question in form.columns)
