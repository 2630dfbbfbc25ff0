"""Default settings. The headers and spelling rules seed a new data directory, where they are edited as tables."""

from __future__ import annotations

from wavefold.operators.spelling import SpellingRule
from wavefold.operators.uploads import HeaderProposal, WaveHeaders

# The exact CSV header of each question on each year's form. The trailing space in "Position " is intentional.
WAVE_HEADERS = {
    2018: {
        "submitted": "Timestamp",
        "age": "Age",
        "gender": "Gender",
        "city": "City",
        "job_title": "Position",
        "experience_years": "Years of experience",
        "seniority": "Your level",
        "work_language": "Main language at work",
        "company_size": "Company size",
        "company_type": "Company type",
        "base_salary": "Current Salary",
        "prev_base_salary": "Salary one year ago",
    },
    2019: {
        "submitted": "Zeitstempel",
        "age": "Age",
        "gender": "Gender",
        "city": "City",
        "job_title": "Position (without seniority)",
        "experience_years": "Years of experience",
        "seniority": "Seniority level",
        "work_language": "Main language at work",
        "company_size": "Company size",
        "company_type": "Company type",
        "base_salary": "Yearly brutto salary (without bonus and stocks)",
        "bonus": "Yearly bonus",
        "stocks": "Yearly stocks",
        "prev_base_salary": (
            "Yearly brutto salary (without bonus and stocks) one year ago. Only answer if staying in same country"
        ),
        "prev_bonus": "Yearly bonus one year ago. Only answer if staying in same country",
        "prev_stocks": "Yearly stocks one year ago. Only answer if staying in same country",
        "vacation_days": "Number of vacation days",
        "technology": "Your main technology / programming language",
    },
    2020: {
        "submitted": "Timestamp",
        "age": "Age",
        "gender": "Gender",
        "city": "City",
        "job_title": "Position ",
        "experience_years": "Total years of experience",
        "seniority": "Seniority level",
        "work_language": "Main language at work",
        "company_size": "Company size",
        "company_type": "Company type",
        "base_salary": "Yearly brutto salary (without bonus and stocks) in EUR",
        "bonus": "Yearly bonus + stocks in EUR",
        "prev_base_salary": (
            "Annual brutto salary (without bonus and stocks) one year ago. Only answer if staying in the same country"
        ),
        "prev_bonus": "Annual bonus+stocks one year ago. Only answer if staying in same country",
        "vacation_days": "Number of vacation days",
        "technology": "Your main technology / programming language",
    },
}

# Header of the free-text question at the end of a form. This column is optional in exports.
REMARKS_HEADER = "Anything else?"

# Header aliases (rewordings and translations) accepted in every wave.
ACCEPTED_HEADERS = {
    "submitted": "Sent at",
    "age": "Alter",
    "gender": "Geschlecht",
    "city": "Where do you work?",
    "job_title": "Job title",
    "experience_years": "Berufserfahrung (Jahre)",
    "company_size": "Firmengröße",
    "base_salary": "Gross base pay per year",
}

# Spelling variants of Python, replaced as substrings in this order.
PYTHON_FRAGMENTS = ("Python ", "Ml/Python", "python ", "python", "Pyrhon", "pythin")

# Canonical technology labels and their variants, which must match the whole answer.
TECHNOLOGY_SPELLINGS = {
    "Javascript / Typescript": (
        "Javascript",
        "Typescript",
        "JavaScript",
        "javascript",
        "TypeScript",
        "typescript",
        "JavaScript ",
        "TypeScript/JavaScript",
        "Javascript ",
        "JS",
    ),
    "C/C++": ("C++", "C"),
    "Java": ("java", "JAVA"),
    ".NET": (".net", ".Net"),
    "Go": ("go", "golang", "Golang"),
    "PHP": ("php", "Php"),
    "SAP / ABAP": ("SAP", "SAP ABAP", "SAP BW / ABAP"),
    "SQL": ("Sql", "sql"),
}


def default_rules() -> list[SpellingRule]:
    """Build numbered spelling rules from ``PYTHON_FRAGMENTS`` and ``TECHNOLOGY_SPELLINGS``."""
    rules = [(False, substring, "Python") for substring in PYTHON_FRAGMENTS]
    rules += [
        (True, spelling, label)
        for label, spellings in TECHNOLOGY_SPELLINGS.items()
        for spelling in spellings
    ]
    return [SpellingRule(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)]


def default_proposals(headers: WaveHeaders) -> list[HeaderProposal]:
    """Build proposals from ``ACCEPTED_HEADERS`` and the minor variants of each header that form tools produce."""
    proposals = [
        HeaderProposal(wave, alias, field)
        for wave in headers
        for field, alias in ACCEPTED_HEADERS.items()
    ]
    for wave, field_headers in headers.items():
        for field, header in field_headers.items():
            variants = (header.lower(), f"Q. {header}", f"{header}?", f"{header} ")
            proposals += [HeaderProposal(wave, variant, field) for variant in variants]
    return proposals
