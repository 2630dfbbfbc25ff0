"""Classify free-text job titles into about a dozen roles.

Common titles are identified by frequency. Other titles are fuzzy-matched to them, ignoring case,
whitespace, accents, team or remark suffixes, and typos. Roles are then assigned by keyword.
A common title that matches no keyword becomes its own role.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from wavefold.cluster import checkpoint
from wavefold.functions.expressions import constant
from wavefold.functions.text import nearest_spelling, plain_words
from wavefold.operators.joins import join_lookup
from wavefold.operators.profile import value_counts
from wavefold.operators.typos import common_values

OTHER_ROLE = "Other"

# A title is common if it appears in at least 1 in N responses.
COMMON_ONE_IN = 500

# Regexes matched against the normalized title. The first match wins, so the most general role is last.
ROLE_KEYWORDS = {
    "Management": r"manager|\bhead\b|\b(team|tech) ?lead|director|\bcto\b|product owner|coach|scrum",
    "Architecture": r"architect",
    "Design": r"designer|\bux\b",
    "Quality assurance": r"\bqa\b|\btest|quality",
    "Security": r"security",
    "Operations": r"dev ?ops|reliability|\bsre\b|admin|\bdba\b|infrastructure",
    "Data": r"\bdata\b|\bml\b|machine learning|analyst",
    "Research": r"research|\br d\b|scientist",
    "Consulting": r"consultant|berater",
    "Support and documentation": r"support|writer",
    "Software development": r"software|develop|\bdev\b|engineer|programmer|entwickler|разработчик|開発者",
}

# Matches title suffixes, as in 'Tester, Payments', 'Tester (Maps)', 'Tester - Search', 'Tester: a remark'.
_TITLE_SUFFIX_PATTERN = r'(?s)(?<=\S)(?:,|\h*+[("]|\h++-\h|:\h).*'


def assign_roles(
    df: DataFrame,
    title_col: str = "job_title",
    keywords: Mapping[str, str] = ROLE_KEYWORDS,
) -> DataFrame:
    """Return one row per distinct title, with ``title_col``, ``common_title``, ``role`` and ``n_rows``.

    ``common_title`` is the most frequent spelling of the matched common title, or null if there is no close match.
    ``keywords`` maps roles to regexes in priority order. If none matches, the role falls back to the common title,
    then to 'Other'.
    """
    titles_df = value_counts(df.filter(isnotnull(title_col)), title_col)
    titles_df = checkpoint(
        titles_df.withColumn(
            "core", plain_words(regexp_replace(title_col, _TITLE_SUFFIX_PATTERN, ""))
        )
    )
    top_spelling = max_by(title_col, struct("n_rows", title_col)).alias("spelling")
    counts_df = (
        titles_df.filter(col("core") != "")
        .groupBy("core")
        .agg(F.sum("n_rows").alias("n_rows"), top_spelling)
    )
    common_rows = common_values(counts_df, "core", COMMON_ONE_IN)

    candidates = [row["core"] for row in common_rows]
    candidate_array = constant(candidates, "array<string>")
    spellings = constant([row["spelling"] for row in common_rows], "array<string>")
    exact_index = try_element_at(
        constant({title: i for i, title in enumerate(candidates)}, "map<string,int>"),
        "core",
    )
    common_title = get(spellings, "place")
    keyword_matches = (
        when(col("core").rlike(pattern), role) for role, pattern in keywords.items()
    )
    role = coalesce(*keyword_matches, common_title, lit(OTHER_ROLE))
    return (
        titles_df.withColumn(
            "place",
            coalesce(
                exact_index, nearest_spelling(col("core"), candidate_array)["place"]
            ),
        )
        .withColumn("core", coalesce(get(candidate_array, "place"), "core"))
        .select(
            title_col, common_title.alias("common_title"), role.alias("role"), "n_rows"
        )
    )


def add_role(
    df: DataFrame,
    keys: Sequence[str],
    title_col: str = "job_title",
    keywords: Mapping[str, str] = ROLE_KEYWORDS,
) -> DataFrame:
    """Add a ``role`` column based on each row's title, or null if the title is null. ``keys`` identify a row."""
    roles_df = assign_roles(df, title_col, keywords).select(
        title_col, "role", col("n_rows").alias("_n")
    )
    return join_lookup(df, roles_df, [title_col], spread_by=keys, weight="_n").drop(
        "_n"
    )
