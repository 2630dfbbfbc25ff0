"""Parse raw chat transcripts into turns and render them with a canonical chat template.

A transcript consists of one or more pieces ``(conv_id, position, text)``, each holding complete lines. Long
transcripts are split into parts and decoded in parallel. Each part first computes a transfer matrix: the best score
between every pair of boundary states. Viterbi over these small matrices determines the boundary states, and each
part then decodes its segment of the globally optimal path. With very many parts, the matrices are reduced recursively.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    nullif,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wavefold.cluster import checkpoint, collect_at_most
from wavefold.llm.batches import map_slices
from wavefold.llm.columns import NULL_ID_SENTINEL, sanitize_text
from wavefold.llm.speaker_model import (
    FEATURES,
    RARE_VALUE,
    Line,
    SpeakerModel,
    viterbi_path,
    max_plus_product,
    parse_lines,
)
from wavefold.operators.joins import join_lookup
from wavefold.operators.ranking import running_totals

PART_SIZE = 256
MAX_ROLES = 32

_COUNTS_SCHEMA = "kind string, value string, role string, opens boolean, n long"
_TRANSFERS_SCHEMA = "conv_id long, part long, scores array<double>"
_PARSED_SCHEMA = (
    "conv_id long, part long, continues_turn boolean, turns array<struct<role: string, text: string>>, "
    "rendered string, reply_spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reply_role: str = "assistant"

    def defused(self, text: str) -> str:
        """Escape template delimiters in ``text`` by inserting a space into each, to prevent turn injection."""
        for delimiter in (self.opening, self.closing):
            text = text.replace(delimiter, f"{delimiter[0]} {delimiter[1:]}")
        return text


def train_speaker_model(
    turns: DataFrame, min_fraction: float = 1e-4, min_count: int = 3
) -> SpeakerModel:
    """Train from transition and emission counts. Each piece is one raw turn with its speaker marker and ``role``.

    Feature values seen on fewer than ``min_count`` lines, or less than ``min_fraction`` of them, become ``RARE_VALUE``.
    This bounds the model size and lets it handle unseen speakers. Pieces with a null role or no text
    are ignored, and rows are deduplicated. With empty input, the only role is ``user``.
    """

    def count_events(batch: pa.RecordBatch) -> list:
        counts: Counter[tuple[str, str, str, bool]] = Counter()
        for pieces, is_first in zip(
            batch["pieces"].to_pylist(), batch["is_first"].to_pylist(), strict=True
        ):
            prev_state = ("start", "") if is_first else None
            for piece in pieces:
                for line_index, line in enumerate(parse_lines(piece["text"])):
                    events = [
                        *zip(FEATURES, line.features, strict=True),
                        *filter(None, [prev_state]),
                    ]
                    counts.update(
                        (kind, value, piece["role"], line_index == 0)
                        for kind, value in events
                    )
                    prev_state = (
                        "continuing" if line_index else "opening",
                        piece["role"],
                    )
        return [*([key[i] for key in counts] for i in range(4)), list(counts.values())]

    parts = _group_into_parts(turns.filter(col("role").isNotNull()), PART_SIZE, "role")
    partial_counts = map_slices(parts, count_events, _COUNTS_SCHEMA, col("n_bytes"))
    keys = ("kind", "value", "role", "opens")
    total = F.sum("n").alias("n")
    counts = checkpoint(partial_counts.groupBy(*keys).agg(total))

    role_counts = collect_at_most(
        counts.filter(col("kind") == FEATURES[0]).groupBy("role").agg(total),
        MAX_ROLES,
        "roles",
    )
    threshold = max(min_count, min_fraction * sum(row.n for row in role_counts))
    # Safe to broadcast: at most 1 / min_fraction values per feature reach the threshold.
    frequent = (
        counts.groupBy("kind", "value")
        .agg(total)
        .filter(col("n") >= threshold)
        .withColumnRenamed("n", "n_lines")
    )
    is_rare = col("kind").isin(*FEATURES) & col("n_lines").isNull()
    pooled = counts.join(broadcast(frequent), ["kind", "value"], "left")
    pooled = pooled.withColumn(
        "value", when(is_rare, RARE_VALUE).otherwise(col("value"))
    )
    return SpeakerModel.from_counts(pooled.groupBy(*keys).agg(total).collect())


def parse_transcripts(
    pieces: DataFrame,
    model: SpeakerModel,
    template: ChatTemplate = ChatTemplate(),
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Parse transcripts into one row per ``conv_id`` and ``part``, a zero-indexed chunk of ``part_size`` pieces.

    - ``turns``: roles and texts, without speaker markers. If ``continues_turn``, the first began in an earlier part;
    - ``rendered``: the turns formatted with the template. Concatenating the parts gives the full transcript;
    - ``reply_spans``: the character spans of ``rendered`` to use as training targets.

    Null or blank pieces are dropped, as are transcripts with no other pieces. Rows are deduplicated. A null
    position is treated as 0, and ties on position are broken by text. Null ids form a single transcript.
    Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    if part_size < 2:
        raise ValueError("A part must hold at least two pieces.")

    def compute_transfers(batch: pa.RecordBatch) -> list:
        scores = [
            model.transfer(_lines(part)).ravel() for part in batch["pieces"].to_pylist()
        ]
        return [batch["conv_id"], batch["part"], scores]

    def parse_batch(batch: pa.RecordBatch) -> list:
        parsed = []
        for row in batch.to_pylist():
            lines = _lines(row["pieces"])
            prev_state = model.start if row["is_first"] else row["before"]
            states = model.viterbi(lines, prev_state, row["last"])
            prev_role = None if row["is_first"] else model.roles[prev_state // 2]
            parsed.append(
                _render_part(
                    lines, states, model.roles, template, prev_role, row["is_last"]
                )
            )
        return [batch["conv_id"], batch["part"], *map(list, zip(*parsed, strict=True))]

    parts = checkpoint(_group_into_parts(pieces, part_size))
    is_single_part = col("is_first") & col("is_last")
    transfers = map_slices(
        parts.filter(~is_single_part),
        compute_transfers,
        _TRANSFERS_SCHEMA,
        col("n_bytes"),
    )
    max_parts = (parts.agg(F.max("part")).first()[0] or 0) + 1
    boundaries = _compute_boundary_states(transfers, model, max_parts, part_size)
    with_boundaries = parts.filter(~is_single_part).join(
        boundaries.hint("merge"), ["conv_id", "part"]
    )
    all_parts = parts.filter(is_single_part).unionByName(
        with_boundaries, allowMissingColumns=True
    )
    return map_slices(
        all_parts, parse_batch, _PARSED_SCHEMA, col("n_bytes")
    ).withColumn("conv_id", nullif("conv_id", lit(NULL_ID_SENTINEL)))


def _group_into_parts(pieces: DataFrame, part_size: int, *label_cols: str) -> DataFrame:
    """Return one row per part, with its sorted ``pieces``, size in bytes, and ``is_first`` and ``is_last`` flags."""
    conv_id = coalesce(col("conv_id").cast("long"), lit(NULL_ID_SENTINEL)).alias(
        "conv_id"
    )
    piece = struct(
        zeroifnull(col("position").cast("long")).alias("position"),
        sanitize_text(),
        *label_cols,
    )
    # Drop blank pieces using Python's definition of whitespace, which adds four control characters to Unicode's.
    non_blank = pieces.filter(col("text").rlike(r"(?U)[^\s\x1c-\x1f]")).select(
        conv_id, piece.alias("piece")
    )

    # Only transcripts that may exceed one part need row numbers. The text of all others is shuffled just once.
    lengths = (
        pieces.select(conv_id)
        .groupBy("conv_id")
        .agg(count("*").alias("n"))
        .filter(col("n") > part_size)
    )
    with_lengths = join_lookup(non_blank, lengths, ["conv_id"], ["piece"], weight="n")
    short_transcripts = (
        with_lengths.filter(col("n").isNull())
        .withColumns({"part": lit(0), "final": lit(0)})
        .drop("n")
    )
    long_transcripts = (
        with_lengths.filter(col("n").isNotNull())
        .drop("n")
        .distinct()
        .withColumn("n", lit(1))
    )
    numbered = running_totals(
        long_transcripts, ["conv_id"], ["piece"], ["n"]
    ).selectExpr(
        "conv_id",
        "piece",
        f"(running_n - 1) div {part_size} AS part",
        f"(total_n - 1) div {part_size} AS final",
    )

    is_first = (col("part") == 0).alias("is_first")
    is_last = (col("part") == col("final")).alias("is_last")
    return (
        numbered.unionByName(short_transcripts)
        .groupBy("conv_id", "part", is_first, is_last)
        .agg(
            sort_array(collect_set("piece")).alias("pieces"),
            F.sum(octet_length("piece.text")).alias("n_bytes"),
        )
    )


def _compute_boundary_states(
    transfers: DataFrame, model: SpeakerModel, max_parts: int, block_size: int
) -> DataFrame:
    """Return each part's preceding (``before``) and final (``last``) state on its transcript's Viterbi path.

    Each task decodes one block of parts. If a transcript spans several blocks, each is first reduced to a single
    transfer matrix, and the block boundary states are computed recursively by treating blocks as parts.
    """

    def to_matrices(block: pa.Table) -> np.ndarray:
        return (
            block["scores"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, *model.transitions.shape)
        )

    def reduce_block(block: pa.Table) -> pa.Table:
        scores = max_plus_product(to_matrices(block.sort_by("part"))).ravel()
        return pa.table(
            {
                "conv_id": block["conv_id"][:1],
                "part": block["block"][:1],
                "scores": [scores],
            }
        )

    def decode_block(block: pa.Table) -> pa.Table:
        block, prev_state = block.sort_by("part"), block["before"][0].as_py()
        last_states = viterbi_path(
            to_matrices(block), prev_state, block["last"][0].as_py()
        )
        boundaries = {"before": [prev_state, *last_states[:-1]], "last": last_states}
        return pa.table(
            {"conv_id": block["conv_id"], "part": block["part"], **boundaries}
        )

    keys = ["conv_id", "block"]
    blocks = transfers.withColumn("block", expr(f"part div {block_size}"))
    if max_parts <= block_size:
        blocks = blocks.withColumns(
            {"before": lit(model.start), "last": lit(None).cast("long")}
        )
    else:
        blocks = checkpoint(blocks)
        block_transfers = blocks.groupBy(*keys).applyInArrow(
            reduce_block, _TRANSFERS_SCHEMA
        )
        block_boundaries = _compute_boundary_states(
            block_transfers, model, math.ceil(max_parts / block_size), block_size
        )
        blocks = blocks.join(
            block_boundaries.toDF(*keys, "before", "last").hint("merge"), keys
        )
    return blocks.groupBy(*keys).applyInArrow(
        decode_block, "conv_id long, part long, before long, last long"
    )


def _lines(pieces: Sequence[dict]) -> list[Line]:
    return [line for piece in pieces for line in parse_lines(piece["text"])]


def _render_part(
    lines: Sequence[Line],
    states: Sequence[int],
    roles: Sequence[str],
    template: ChatTemplate,
    active_role: str | None,
    is_last: bool,
) -> tuple[bool, list[tuple[str, str]], str, list[tuple[int, int]]]:
    """Build the output columns for one part. ``active_role`` is the role speaking at the end of the previous part."""
    turn_lines: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, states, strict=True):
        if state % 2 == 0 or not turn_lines:
            turn_lines.append((roles[state // 2], []))
        turn_lines[-1][1].append(
            "\n" * (line.n_blanks_before + 1) + line.text
            if state % 2
            else line.after_marker
        )
    turns = [(speaker, "".join(text)) for speaker, text in turn_lines]

    continues_turn = states[0] % 2 == 1
    segments = []
    for turn_index, (speaker, text) in enumerate(turns):
        if turn_index or not continues_turn:
            segments += (
                [(template.closing, active_role), ("\n", None)]
                if active_role is not None
                else []
            )
            segments.append((f"{template.opening}{speaker}\n", None))
        active_role = speaker
        segments.append((template.defused(text), active_role))
    if is_last:
        segments += [(template.closing, active_role), ("\n", None)]

    spans, offset = [], 0
    for text, speaker in segments:
        if speaker == template.reply_role:
            start = spans.pop()[0] if spans and spans[-1][1] == offset else offset
            spans.append((start, offset + len(text)))
        offset += len(text)
    return continues_turn, turns, "".join(text for text, _ in segments), spans
