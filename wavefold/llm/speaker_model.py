"""A hidden Markov model that assigns a speaker role to each line of a transcript.

State ``2r`` is a line that starts a turn of role ``r``, and state ``2r + 1`` is a line that continues it. Each line
emits a few features, assumed conditionally independent given the state. The main ones are the name and format of
any candidate speaker marker at the start of the line; the model infers whether it is a real marker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

FEATURES = ("speaker", "marker", "length", "ending")

# Placeholder for rare or unseen feature values.
RARE_VALUE = "?"

_NAME = r"([^\W\d_][\w.'-]{0,15}(?: [\w.'-]{1,15})?)"
_MARKER_FORMS = {
    "bold": rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    "heading": rf"#{{1,4}} {_NAME}(?::|$)",
    "square": rf"\[{_NAME}\]:?",
    "angle": rf"<\|?{_NAME}\|?>:?",
    "colon": rf"{_NAME} ?[:：]",
}
_TIMESTAMP = r"\[?\d\d?:\d\d(?::\d\d)?\]? "
_MARKER = re.compile(
    rf"(?:{_TIMESTAMP})?(?:{'|'.join(_MARKER_FORMS.values())})(?:\s|$|(?<=[：>]))"
)
_FORM_NAMES = ("", *_MARKER_FORMS)

_SMOOTHING = 0.1
# Weight of the distribution pooled over all states, per style feature, so unusual style cannot outweigh a marker.
_BACK_OFF = {"length": 0.2, "ending": 0.2}


@dataclass(frozen=True, slots=True)
class Line:
    """A non-blank transcript line. A marker-only line is merged with the next, unless that has its own marker."""

    text: str
    n_blanks_before: int
    after_marker: str
    features: tuple[str, ...]


def parse_lines(chunk: str) -> list[Line]:
    """Parse a transcript chunk into lines, ignoring leading and trailing blank lines."""
    lines: list[Line] = []
    n_blanks = 0
    for text in chunk.replace("\r\n", "\n").split("\n"):
        if not text.strip():
            n_blanks += bool(lines)
            continue
        if marker := _MARKER.match(text):
            speaker = marker[marker.lastindex].lower()
            marker_form = _FORM_NAMES[marker.lastindex]
            lines.append(
                _build_line(text, n_blanks, text[marker.end() :], speaker, marker_form)
            )
        elif lines and not lines[-1].after_marker:
            marker_line = lines.pop()
            merged_text = marker_line.text + "\n" * (n_blanks + 1) + text
            lines.append(
                _build_line(
                    merged_text,
                    marker_line.n_blanks_before,
                    text,
                    *marker_line.features[:2],
                )
            )
        else:
            lines.append(_build_line(text, n_blanks, text, "", ""))
        n_blanks = 0
    return lines


def _build_line(
    text: str, n_blanks_before: int, content: str, speaker: str, marker_form: str
) -> Line:
    length_bucket = str(min(len(content).bit_length(), 11))
    last_char = content.rstrip()[-1:]
    return Line(
        text,
        n_blanks_before,
        content,
        (
            speaker,
            marker_form,
            length_bucket,
            last_char if last_char in ".?!:," else "other",
        ),
    )


@dataclass(frozen=True)
class SpeakerModel:
    """HMM parameters as log-probabilities. ``transitions[previous, next]`` has an extra row for the start state."""

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: tuple[Mapping[str, np.ndarray], ...]
    """One table per feature in ``FEATURES``, mapping each value to its per-state log-probabilities."""

    @classmethod
    def from_counts(
        cls, counts: Iterable[tuple[str, str, str, bool, int]]
    ) -> SpeakerModel:
        """Estimate a model from ``(kind, value, role, starts_turn, n)`` rows of emission and transition counts.

        For emissions, ``kind`` is the feature name. For transitions, it is either ``start``, or ``opening`` or
        ``continuing`` with the previous line's role as the value.
        """
        counts = list(counts)
        roles = tuple(sorted({role for _, _, role, _, _ in counts})) or ("user",)
        n_states = 2 * len(roles)
        transitions = np.zeros((n_states + 1, n_states))
        transitions[:, ::2] = _SMOOTHING
        transitions[np.arange(n_states), np.arange(n_states) | 1] = _SMOOTHING
        emissions = {
            feature: {RARE_VALUE: np.full(n_states, _SMOOTHING)} for feature in FEATURES
        }
        for kind, value, role, starts_turn, n in counts:
            state = 2 * roles.index(role) + (not starts_turn)
            if kind in emissions:
                emissions[kind].setdefault(value, np.full(n_states, _SMOOTHING))[
                    state
                ] += n
            else:
                prev_state = (
                    n_states
                    if kind == "start"
                    else 2 * roles.index(value) + (kind == "continuing")
                )
                transitions[prev_state, state] += n

        def compute_emission_log_probs(feature: str) -> dict[str, np.ndarray]:
            totals = sum(emissions[feature].values())
            backoff = _BACK_OFF.get(feature, 0)
            return {
                value: _quantized_log(
                    (1 - backoff) * state_counts / totals
                    + backoff * state_counts.sum() / totals.sum()
                )
                for value, state_counts in emissions[feature].items()
            }

        transition_probs = transitions / transitions.sum(axis=1, keepdims=True)
        return cls(
            roles,
            _quantized_log(transition_probs),
            tuple(map(compute_emission_log_probs, FEATURES)),
        )

    @property
    def start(self) -> int:
        """The start state, which precedes a transcript's first line."""
        return len(self.transitions) - 1

    def viterbi(
        self, lines: Sequence[Line], prev_state: int, last: int | None = None
    ) -> list[int]:
        """Return the most likely state sequence for ``lines`` after ``prev_state``, ending in ``last`` if given."""
        return viterbi_path(
            (self.transitions + self._evidence(line) for line in lines),
            prev_state,
            last,
        )

    def transfer(self, lines: Sequence[Line]) -> np.ndarray:
        """Return the best path score through ``lines`` for each (preceding state, final state) pair."""
        return max_plus_product(
            self.transitions + self._evidence(line) for line in lines
        )

    def _evidence(self, line: Line) -> np.ndarray:
        return sum(
            table.get(value, table[RARE_VALUE])
            for table, value in zip(self.emissions, line.features, strict=True)
        )


def max_plus_product(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Combine the per-step score matrices into one matrix of best path scores, using the max-plus product."""
    return reduce(lambda acc, step: (acc[:, :, None] + step[:-1]).max(axis=1), steps)


def viterbi_path(
    steps: Iterable[np.ndarray], prev_state: int, last: int | None = None
) -> list[int]:
    """Return the Viterbi state after each step, given scores ``step[previous, next]``. Ties go to the lower state."""
    steps = iter(steps)
    scores, backpointers = next(steps)[prev_state], []
    for step in steps:
        candidate_scores = scores[:, None] + step[:-1]
        backpointers.append(candidate_scores.argmax(axis=0).tolist())
        scores = candidate_scores.max(axis=0)
    path = [int(scores.argmax()) if last is None else last]
    for best_previous in reversed(backpointers):
        path.append(best_previous[path[-1]])
    return path[::-1]


def _quantized_log(probs: np.ndarray) -> np.ndarray:
    """Return logs rounded to multiples of 2**-16, so sums are exact and ties do not depend on transcript chunking."""
    with np.errstate(divide="ignore"):
        return np.round(np.log(probs) * 2**16) / 2**16
