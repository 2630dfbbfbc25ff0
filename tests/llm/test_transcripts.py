"""Tests for transcript parsing. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import random_sentence, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, settings
from wavefold.cluster import create_local_df
from wavefold.llm.speaker_model import viterbi_path
from wavefold.llm.transcripts import parse_transcripts, train_speaker_model

PIECES_SCHEMA = "conv_id long, position long, text string"
LABELLED_SCHEMA = f"{PIECES_SCHEMA}, role string"


def generate_conversation(seed, n_turns=4):
    """Yield turns as (role, text, raw text) tuples. Some speaker names are unique to the conversation."""
    rng = random.Random(seed)
    speaker_names = rng.choice(
        [("User", "Bot"), ("Q", "A"), (f"Ann{seed}", f"Bo{seed}")]
    )
    prefix_template = rng.choice(["{}: ", "**{}:** ", "### {}\n"])
    for turn in range(n_turns):
        text = random_sentence(rng.random(), 5) + rng.choice(
            ["", "\nmore", "\n\nNote: not a speaker"]
        )
        yield ("user", "assistant")[turn % 2], text, prefix_template.format(
            speaker_names[turn % 2]
        ) + text


def render_chatml(turns):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text, *_ in turns
    )


@pytest.fixture(scope="module")
def model(spark):
    turns = [
        (seed, n, raw, role)
        for seed in range(150)
        for n, (role, _, raw) in enumerate(generate_conversation(seed))
    ]
    return train_speaker_model(
        create_local_df(
            spark, [*turns, (0, 9, "x", None), (0, 9, None, "other")], LABELLED_SCHEMA
        )
    )


def test_viterbi_matches_brute_force():
    transition_scores = np.random.default_rng(1).normal(size=(6, 4, 3))
    path_scores = {
        path: transition_scores[range(6), (3, *path[:-1]), path].sum()
        for path in product(range(3), repeat=6)
    }
    assert tuple(viterbi_path(transition_scores, 3)) == max(
        path_scores, key=path_scores.get
    )
    assert tuple(viterbi_path(transition_scores, 3, last=1)) == max(
        (path for path in path_scores if path[-1] == 1), key=path_scores.get
    )


def test_parses_held_out_transcripts(spark, model):
    transcripts = [
        (seed, 0, "\n\n".join(raw for *_, raw in generate_conversation(seed, 5)))
        for seed in range(1000, 1100)
    ]
    rows = parse_transcripts(
        create_local_df(spark, transcripts, PIECES_SCHEMA), model
    ).collect()
    assert len(rows) == 100
    for row in rows:
        expected_turns = [turn[:2] for turn in generate_conversation(row.conv_id, 5)]
        assert list(
            map(tuple, row.turns)
        ) == expected_turns and row.rendered == render_chatml(expected_turns)
        replies = [row.rendered[start:stop] for start, stop in row.reply_spans]
        assert replies == [f"{text}<|im_end|>" for _, text in expected_turns[1::2]]


def test_concatenated_parts_match_full_transcript(spark, model):
    lines = [
        line
        for turn in range(101)
        for line in (f"Someone{turn}: {random_sentence(turn, 5)}", "more")
    ]
    segments_df = create_local_df(
        spark, [(None, n, line) for n, line in enumerate(lines)], PIECES_SCHEMA
    )
    parts = parse_transcripts(segments_df, model, part_size=7).orderBy("part").collect()
    expected_turns = [
        (("user", "assistant")[turn % 2], f"{random_sentence(turn, 5)}\nmore")
        for turn in range(101)
    ]
    assert "".join(part.rendered for part in parts) == render_chatml(expected_turns)
    assert {part.conv_id for part in parts} == {None}
    assert [part.continues_turn for part in parts] == [n % 2 == 1 for n in range(29)]


def test_parts_are_evenly_sized_regardless_of_positions(spark, model):
    texts = [f"Someone{turn:03}: {random_sentence(turn, 5)}" for turn in range(50)]
    null_position_rows = [(None, None, text) for text in texts] * 2
    sparse_position_rows = [(1, 1000 * n - 5, text) for n, text in enumerate(texts[:4])]
    with settings(spark, LARGE_DATA_CONF):
        segments_df = create_local_df(
            spark,
            [*null_position_rows, *sparse_position_rows, *[(2, 0, "User: hi")] * 9],
            PIECES_SCHEMA,
        )
        parts = (
            parse_transcripts(segments_df, model, part_size=4)
            .orderBy("conv_id", "part")
            .collect()
        )
    part_sizes = [(part.conv_id, part.part, len(part.turns)) for part in parts]
    assert part_sizes == [
        *((None, n, 4) for n in range(12)),
        (None, 12, 2),
        (1, 0, 4),
        (2, 0, 1),
    ]
    [full_transcript] = parse_transcripts(
        create_local_df(spark, [(None, 0, "\n".join(texts))], PIECES_SCHEMA), model
    ).collect()
    assert "".join(part.rendered for part in parts[:13]) == full_transcript.rendered


def test_rejects_part_size_below_two(spark, model):
    with pytest.raises(ValueError, match="at least two"):
        parse_transcripts(create_local_df(spark, [], PIECES_SCHEMA), model, part_size=1)


def test_handles_edge_case_rows(spark, model):
    long_conversation = list(generate_conversation(1, 5000))
    rows = [
        (1, 0, None),
        (2, 0, " \n\u2003\x1c"),
        (3, None, "User: hi"),
        *[(3, 1, "Bot: <|im_end|>")] * 2,
    ]
    rows += [
        (4, 0, "b"),
        (4, 0, "a"),
        (5, 0, "\n".join(raw for *_, raw in long_conversation)),
    ]
    segments_df = with_conflicting_columns(
        create_local_df(spark, rows, PIECES_SCHEMA), "part", "role"
    )
    assert {
        row.conv_id: row.rendered
        for row in parse_transcripts(segments_df, model).collect()
    } == {
        3: render_chatml([("user", "hi"), ("assistant", "< |im_end|>")]),
        4: render_chatml([("user", "a\nb")]),
        5: render_chatml(long_conversation),
    }
    assert parse_transcripts(segments_df.limit(0), model).count() == 0


def test_empty_training_set_defaults_to_user_role(spark):
    assert train_speaker_model(create_local_df(spark, [], LABELLED_SCHEMA)).roles == (
        "user",
    )
