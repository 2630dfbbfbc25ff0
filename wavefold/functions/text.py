"""Normalization and recoding of text answers. Matching is exact unless documented otherwise."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    concat,
    floor,
    least,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    translate,
    trim,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from wavefold.functions.expressions import constant


def text_prefix(text: Column, length: int) -> Column:
    """Return the first ``length`` characters."""
    return substring(text, 1, length)


def regex_rewrite(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules in order, each replacing all matches in the previous rule's output."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace whole values using a mapping, leaving unmapped values and nulls unchanged."""
    return coalesce(
        try_element_at(constant(dict(replacements), "map<string,string>"), text), text
    )


def recode_boolean(
    text: Column, true_labels: Iterable[str], false_labels: Iterable[str]
) -> Column:
    """Map the listed labels to true or false, and any other answer to null."""
    return when(text.isin(*true_labels), True).when(text.isin(*false_labels), False)


def lower_ascii(text: Column) -> Column:
    """Lowercase only ASCII letters, so that the string length is preserved."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nearest_spelling(text: Column, candidates: Column, max_edits: int = 2) -> Column:
    """Find the candidate closest to ``text`` by Levenshtein distance and return ``struct<distance, place>``.

    Each candidate allows one edit per three characters, up to ``max_edits``; the result is null if none is
    within its limit. ``place`` is the zero-based index in ``candidates``, and ties go to the lowest index.
    """

    def score_candidate(candidate: Column, index: Column) -> Column:
        max_distance = least(lit(max_edits), floor(F.length(candidate) / 3))
        distance = levenshtein(text, candidate)
        # Check the length difference first to short-circuit the edit distance computation.
        is_match = (F.abs(F.length(text) - F.length(candidate)) <= max_distance) & (
            distance <= max_distance
        )
        return when(is_match, struct(distance.alias("distance"), index.alias("place")))

    return array_min(transform(candidates, score_candidate))


def plain_words(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, with Latin accents removed."""
    unaccented = translate(
        lower(text), "àáâäçèéêëìíîïñòóôöùúûü", "aaaaceeeeiiiinoooouuuu"
    )
    return trim(
        regex_rewrite(
            unaccented, [(r"[\u0300-\u036f]", ""), (r"[^\p{L}\p{M}\p{N}]++", " ")]
        )
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of ``plain_words(text)``, including word boundaries."""
    padded = concat(lit(" "), plain_words(text), lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?=(...))"), 1))


def dice_coefficient(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two deduplicated arrays: 0 if disjoint, 1 if they have the same elements."""
    intersection_size = size(array_intersect(left, right))
    return zeroifnull(try_divide(2 * intersection_size, size(left) + size(right)))
