"""Quality filtering: remove lines that violate a rule, then reject documents with too much text removed.

All rules are row-level column expressions, so they need no shuffle or Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from wavefold.llm.columns import (
    pack,
    trimmed,
    unpack,
    sanitize_text,
    with_computed_columns,
    words,
)

SYMBOL = r"[#*$%&|<>]"
NOISE = r"[#*$%&|<>!?]"
SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*(\s|$)|[。！？]"""
MENU_SEPARATOR = r"[|›→·•]| [>»/] "

# Link labels that count as page navigation when they make up an entire line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "share this",
    "add to cart",
)

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
)


@dataclass(frozen=True)
class QualityRules:
    """Phrase lists and thresholds for line removal and document rejection."""

    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    max_menu_item_chars: int = 25
    """A line with three or more delimited items is a menu if their average length is at most this."""
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    """Longer lines are assumed to be content that merely mentions a boilerplate phrase."""
    max_noise_percent: int = 10
    """A line fails if it has three or more ``NOISE`` characters and they exceed this percentage of its length."""
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add cleaned text, quality metrics and a pass/fail flag, computed from each row's ``text``.

    Metrics on the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters matching ``SYMBOL``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by repeated word trigrams, including the first occurrence;
    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeats.

    Cleaning results:

    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: removed lines, counted under the
      first rule they violate. A line fails the punctuation rule if it has no sentence terminator or too much ``NOISE``;
    - ``clean_text``: the remaining lines, including blank ones;
    - ``lost_share``: the fraction of characters in non-blank lines that was removed;
    - ``kept``: not ``base_failed``, and at most ``max_lost_percent`` was removed.

    Null text is treated as empty and rejected. Text is never truncated. Rows are evaluated independently, so
    duplicate rows get identical results, other columns have no effect, and empty input produces empty output.
    Values exactly at a threshold pass. Output columns overwrite input columns of the same name.
    """
    text, lines = col("text"), col("lines")
    evaluated_lines = transform(
        split(text, "\n"), lambda line: _evaluate_line(line, rules)
    )
    parsed_df = with_computed_columns(
        pack(docs, text=sanitize_text()), words=words(text), lines=evaluated_lines
    )

    non_blank_lines = F.filter(lines, lambda line: line["n_chars"] > 0)["text"]
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
    }
    metric_columns = {name: value.cast("long") for name, value in metrics.items()}
    metrics_df = with_computed_columns(
        parsed_df, **metric_columns, windows=_sorted_windows(col("words"))
    )
    metrics_df = with_computed_columns(
        metrics_df, starts=_repeat_starts(col("windows"))
    )
    metrics_df = metrics_df.withColumn(
        "n_repeat_words", _count_covered_words(col("starts"))
    )

    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    n_chars = _count_chars(lines)
    n_removed_chars = _count_chars(
        F.filter(lines, lambda line: line["broken"].isNotNull())
    )
    return unpack(
        metrics_df,
        **{name: col(name) for name in (*metrics, "n_repeat_words")},
        base_failed=base_failed,
        kept=~base_failed & (100 * n_removed_chars <= rules.max_lost_percent * n_chars),
        **{
            f"n_{rule}_lines": _count_violations(lines, rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
        lost_share=n_removed_chars / greatest(n_chars, lit(1)),
        clean_text=array_join(
            F.filter(lines, lambda line: line["broken"].isNull())["text"], "\n"
        ),
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line, its length (0 if blank) and the first rule it violates."""
    is_blank = trimmed(line) == ""
    violated_rule = (
        when(is_blank, lit(None))
        .when(_is_navigation(line, rules), "navigation")
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(_is_badly_punctuated(line, rules), "punctuation")
    )
    n_chars = when(is_blank, 0).otherwise(length(line))
    return struct(
        line.alias("text"), n_chars.alias("n_chars"), violated_rule.alias("broken")
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    n_items = regexp_count(line, lit(MENU_SEPARATOR)) + 1
    is_menu = (n_items >= 3) & (length(line) / n_items <= rules.max_menu_item_chars)
    return is_menu | line.rlike(
        rf"^\P{{L}}*+{_build_phrase_pattern(rules.navigation_lines)}\P{{L}}*+$"
    )


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    return (length(line) <= rules.max_boilerplate_chars) & line.rlike(
        _build_phrase_pattern(rules.boilerplate_phrases)
    )


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    n_noise = regexp_count(line, lit(NOISE)).cast("long")
    is_noisy = (n_noise >= 3) & (
        100 * n_noise > rules.max_noise_percent * length(line).cast("long")
    )
    return is_noisy | ~line.rlike(SENTENCE_END)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex matching any of the literal phrases. It never matches if there are none."""
    return "(?iu:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _sorted_windows(tokens: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(tokens) - 2
    shifted = [
        F.slice(tokens, offset + 1, n_trigrams).alias(name)
        for offset, name in enumerate("abc")
    ]
    return when(
        n_trigrams > 1,
        sort_array(arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("start"))),
    )


def _repeat_starts(trigrams: Column) -> Column:
    """Return the start positions of repeated trigrams in ascending order. ``trigrams`` must be sorted."""

    def matches_at(trigram: Column, index: Column) -> Column:
        other = get(trigrams, index)
        return (
            (trigram["c"] == other["c"])
            & (trigram["b"] == other["b"])
            & (trigram["a"] == other["a"])
        )

    repeats = F.filter(
        trigrams,
        lambda trigram, index: matches_at(trigram, index - 1)
        | matches_at(trigram, index + 1),
    )
    return sort_array(repeats["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at ``starts``, counting overlaps once."""
    new_word_counts = transform(
        starts, lambda start, index: least(lit(3), start - get(starts, index - 1))
    )
    return zeroifnull(_array_sum(new_word_counts))


def _count_chars(lines: Column) -> Column:
    return _array_sum(lines["n_chars"])


def _count_violations(lines: Column, rule: str) -> Column:
    return size(F.filter(lines, lambda line: line["broken"] == rule)).cast("long")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
