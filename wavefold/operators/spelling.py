"""Normalize the spellings of free-text answers to labels, using an ordered list of literal replacement rules."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    lit,
    replace,
    struct,
    transform,
    when,
)

from wavefold.cluster import collect_at_most
from wavefold.functions.expressions import column, constant
from wavefold.functions.text import replace_values
from wavefold.operators.schema import copy_column, select_columns

RULE_SCHEMA = "rule_id bigint, whole_value boolean, old_text string, new_text string"

# Rules are maintained by hand and embedded in the query plan.
MAX_RULES = 100_000
# Up to this many steps are inlined for code generation; consecutive whole-value rules count as one step.
# Beyond that the rules are applied in a slower loop, which keeps the plan small.
MAX_INLINED_STEPS = 32


class SpellingRule(NamedTuple):
    """A replacement of ``old_text`` with ``new_text``, matching either the whole value or any substring."""

    rule_id: int
    whole_value: bool
    old_text: str
    new_text: str


def rules_from_table(rules_df: DataFrame) -> list[SpellingRule]:
    """Collect the rules from a table with ``RULE_SCHEMA``, sorted by ascending ``rule_id``."""
    rows = collect_at_most(
        select_columns(rules_df, SpellingRule._fields), MAX_RULES, "spelling rules"
    )
    return sorted(SpellingRule(*row) for row in rows)


def normalize_spellings(
    df: DataFrame, source_col: str, target_col: str, rules: Sequence[SpellingRule]
) -> DataFrame:
    """Add ``target_col`` by applying the rules to ``source_col`` in order. Stateless, so it also works on streams."""
    rule_groups = [
        list(group) for _, group in groupby(rules, key=lambda rule: rule.whole_value)
    ]
    if (
        sum(1 if group[0].whole_value else len(group) for group in rule_groups)
        > MAX_INLINED_STEPS
    ):
        return df.withColumn(
            target_col,
            aggregate(_rules_to_array(rules), column(source_col), _apply_rule),
        )
    df = copy_column(df, source_col, target_col)
    text = column(target_col)
    for group in rule_groups:
        replace_fn = (
            _replace_whole_values if group[0].whole_value else _replace_substrings
        )
        df = df.withColumn(target_col, replace_fn(text, group))
    return df


def normalize_spelling_array(texts: Column, rules: Sequence[SpellingRule]) -> Column:
    """Apply the rules to each element of a string array and deduplicate the results."""
    return array_distinct(
        transform(
            texts, lambda text: aggregate(_rules_to_array(rules), text, _apply_rule)
        )
    )


def trace_spelling(text: Column, rules: Sequence[SpellingRule]) -> Column:
    """Return ``struct<text, rule_ids>`` with the normalized text and the ids of the rules that changed it."""

    def apply_and_trace(state: Column, rule: Column) -> Column:
        new_text = _apply_rule(state["text"], rule)
        new_state = struct(
            new_text.alias("text"),
            array_append(state["rule_ids"], rule["rule_id"]).alias("rule_ids"),
        )
        return when(new_text != state["text"], new_state).otherwise(state)

    initial_state = struct(
        text.alias("text"), array().cast("array<bigint>").alias("rule_ids")
    )
    return aggregate(_rules_to_array(rules), initial_state, apply_and_trace)


def _rules_to_array(rules: Sequence[SpellingRule]) -> Column:
    return constant([rule._asdict() for rule in rules], f"array<struct<{RULE_SCHEMA}>>")


def _apply_rule(text: Column, rule: Column) -> Column:
    return (
        when(~rule["whole_value"], replace(text, rule["old_text"], rule["new_text"]))
        .when(text == rule["old_text"], rule["new_text"])
        .otherwise(text)
    )


def _replace_substrings(text: Column, rules: Sequence[SpellingRule]) -> Column:
    for rule in rules:
        text = replace(text, lit(rule.old_text), lit(rule.new_text))
    return text


def _replace_whole_values(text: Column, rules: Sequence[SpellingRule]) -> Column:
    """Apply consecutive whole-value rules as one lookup, resolving chained replacements to their final value."""
    replacements: dict[str, str] = {}
    for rule in reversed(rules):
        replacements[rule.old_text] = replacements.get(rule.new_text, rule.new_text)
    return replace_values(text, replacements)
