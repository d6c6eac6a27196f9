"""Parse raw transcripts into canonical chat turns using a hidden Markov model (HMM) over their lines.

Each role has two hidden states: a line either opens a turn or continues one. The observation for a
line is its candidate speaker marker, if any, and its shape features. Viterbi decoding resolves
ambiguities that per-line rules cannot: whether "A:" is the user or the answer, which role "Sam:" has,
who speaks after a bare "---", and that "Note:" does not open a turn.

A transcript is stored as ``conv_id, part, text`` in a single row or in any number of numbered parts.
Parts are joined with line breaks, and their boundaries are not used as features. Long transcripts are
decoded in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import exact_column
from tallymill.llm.viterbi import Steps, decode_blocks
from tallymill.operators.sorted_groups import with_running_sums, with_previous_row
from tallymill.plans.snapshot import Snapshot

ROLES = ("system", "user", "assistant")

_SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}\d_.-]{0,19}(?: [\p{L}\d]{1,12})?"
_MARKER_PATTERN = (
    r"^\s{0,8}(?:\[\d\d?:\d\d(?::\d\d)?\] ?)?"
    rf"(<\|?{_SPEAKER_NAME_PATTERN}\|?>|\[{_SPEAKER_NAME_PATTERN}\]:?|\*\*{_SPEAKER_NAME_PATTERN}:?\*\*:?|#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)|{_SPEAKER_NAME_PATTERN}:(?=\s|$)|[-=]{{3,20}}$)\s*"
)
_NO_MARKER, _RARE_MARKER, _FIRST_MARKER = range(3)
_N_LENGTHS, _N_BEGINNINGS, _N_ENDINGS = 6, 4, 4
_MARKER_PSEUDOCOUNT = 0.05
# Log probabilities are scaled and rounded to integers so that their sums do not depend on block boundaries.
_SCORE_UNITS_PER_NAT = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a rendered turn. ``reserved`` matches control tokens, which are escaped to prevent injection."""

    opening: str = "<|im_start|>%s\n"
    closing: str = "<|im_end|>\n"
    reserved: str = r"<(?=\|\w+\|>)"
    escaped: str = "< "
    trained_role: str = "assistant"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition and emission scores. Role r has states 2r and 2r + 1; the last state is the start state."""

    roles: tuple[str, ...]
    markers: tuple[str, ...]
    move_scores: np.ndarray
    marker_scores: np.ndarray
    shape_scores: np.ndarray

    def steps(self, observations: list[int]) -> Steps:
        """Build one Viterbi step per line, flagging the states that open a turn."""
        marker_ids, shape_ids = np.divmod(observations, len(self.shape_scores))
        steps = np.zeros((len(observations), 2, *self.move_scores.shape))
        steps[:, 0] = (
            self.move_scores
            + (self.marker_scores[marker_ids] + self.shape_scores[shape_ids])[
                :, None, :
            ]
        )
        steps[:, 1, :, ::2] = 1
        return steps


def fit_transcript_model(
    labelled_df: DataFrame,
    *,
    conv_id: str = "conv_id",
    part: str = "part",
    text: str = "text",
    role: str = "role",
    roles: Sequence[str] = ROLES,
    max_markers: int = 500,
    min_marker_count: int = 3,
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions across all labelled transcripts.

    Each part must be one complete turn with a known role. The ``max_markers`` most frequent markers form
    the vocabulary, and the rest share a single rare marker. Turns whose role is null or not in ``roles``
    are ignored. With no training data, every marker opens a turn.
    """
    role_index = (
        F.array_position(F.lit(list(roles)), exact_column(role).cast("string")).cast(
            "int"
        )
        - 1
    )
    turns_df = _parts(
        labelled_df, conv_id, part, text, (2 * role_index).alias("opening")
    ).where("opening >= 0")
    n_states = 2 * len(roles) + 1
    start_state = 2 * len(roles)

    lines_df = turns_df.selectExpr("opening", "posexplode(lines) AS (place, line)")
    features = _extract_marker(F.col("line")).alias("marker"), _encode_line_shape(
        F.col("line")
    ).alias("shape")
    emissions = Snapshot(
        lines_df.groupBy(
            F.expr("opening + int(place > 0)").alias("state"), *features
        ).count()
    )
    vocab_df = (
        emissions.df.where("marker != ''")
        .groupBy("marker")
        .agg(F.sum("count").alias("n"))
    )
    vocab_df = (
        vocab_df.where(f"n >= {min_marker_count}")
        .orderBy(F.desc("n"), "marker")
        .limit(max_markers)
    )
    markers = tuple(row.marker for row in vocab_df.collect())
    marker_counts = np.full(
        (_FIRST_MARKER + len(markers), n_states), _MARKER_PSEUDOCOUNT
    )
    marker_counts[_RARE_MARKER, ::2] = marker_counts[_NO_MARKER, 1::2] = 1
    shape_counts = np.ones((_N_LENGTHS * _N_BEGINNINGS * _N_ENDINGS, n_states))
    _add_counts(
        marker_counts,
        emissions.df.groupBy(_marker_index(F.col("marker"), markers), "state").sum(
            "count"
        ),
    )
    _add_counts(shape_counts, emissions.df.groupBy("shape", "state").sum("count"))
    emissions.discard()

    turn_states_df = turns_df.selectExpr(
        "conv_id", "part", "opening", "size(lines) AS n", "opening + int(n > 1) AS last"
    )
    transitions_df = with_previous_row(
        turn_states_df, "conv_id", ["part", "last"], ["last"]
    ).selectExpr(
        f"""stack(3,
            coalesce(previous.last, {start_state}), opening, 1,
            opening, opening + 1, int(n > 1),
            opening + 1, opening + 1, greatest(n - 2, 0)) AS (before, after, n)"""
    )
    # Any state can transition to an opening state, but a continuation state is reachable only from the same role.
    from_state, to_state = np.indices((n_states, n_states))
    is_allowed = (to_state != start_state) & (
        (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    )
    # Smooth unseen transitions with a pseudocount of about one, or less if the target state is rare.
    state_counts = marker_counts.sum(axis=0)
    transition_counts = is_allowed * state_counts / state_counts.mean()
    _add_counts(transition_counts, transitions_df.groupBy("before", "after").sum("n"))
    scores = (
        _counts_to_log_probs(transition_counts, axis=1),
        _counts_to_log_probs(marker_counts, axis=0),
        _counts_to_log_probs(shape_counts, axis=0),
    )
    return TranscriptModel(tuple(roles), markers, *scores)


def parse_transcripts(
    transcripts_df: DataFrame,
    model: TranscriptModel,
    *,
    conv_id: str = "conv_id",
    part: str = "part",
    text: str = "text",
    lines_per_block: int = 2048,
) -> DataFrame:
    """Split transcripts into ``conv_id, turn, role, text`` rows, numbering turns from 0 and stripping markers.

    Every line is assigned to a turn, and the first line always opens one. Null or empty parts are
    skipped, so a transcript with no other parts yields no turns. A null part number is treated as 0;
    parts with duplicate numbers are all kept and ordered by their content. Rows with a null id are
    grouped into one transcript. Other columns are ignored. ``lines_per_block`` affects only speed and
    memory use, not results.
    """
    if lines_per_block < 2:
        raise ValueError("A block needs room for at least two lines.")

    def encode_observation(line: Column) -> Column:
        return _marker_index(_extract_marker(line), model.markers) * len(
            model.shape_scores
        ) + _encode_line_shape(line)

    blocks_df = (
        with_running_sums(
            _parts(transcripts_df, conv_id, part, text),
            "conv_id",
            ["part", "lines"],
            reach=F.size("lines"),
        )
        .selectExpr(
            "conv_id AS sequence",
            "reach - size(lines) AS first",
            "posexplode(lines) AS (place, line)",
        )
        .groupBy(
            "sequence", F.expr(f"(first + place) div {lines_per_block}").alias("block")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first + place, line))).line AS lines"
            )
        )
        .withColumn("steps", F.transform("lines", encode_observation))
    )
    lines_df = decode_blocks(
        blocks_df, model.steps, 2 * len(model.roles), lines_per_block
    ).selectExpr(
        "sequence AS conv_id",
        "block",
        "posexplode(arrays_zip(lines, states, marks)) AS (place, decoded)",
    )
    line = F.col("decoded.lines")
    state = F.col("decoded.states")
    content = F.when(
        state % 2 == 0, F.nullif(F.regexp_replace(line, _MARKER_PATTERN, ""), F.lit(""))
    ).otherwise(line)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block", "place", content.alias("said")))
    )
    role = F.lit(list(model.roles))[(state / 2).cast("int")].alias("role")
    grouped_by_turn = lines_df.groupBy(
        "conv_id", (F.col("decoded.marks") - 1).alias("turn"), role
    )
    return grouped_by_turn.agg(F.array_join(sorted_lines["said"], "\n").alias("text"))


def render_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Apply the chat template to each turn, adding ``rendered`` and ``loss_start`` columns.

    Concatenating the rendered turns gives the full conversation. ``loss_start`` is the character offset in
    ``rendered`` from which training loss applies; it is null for roles other than ``template.trained_role``.
    Null text is treated as empty, and a null role is rendered as ``unknown``.
    """
    prefix = F.format_string(
        template.opening, F.coalesce(exact_column(role), F.lit("unknown"))
    )
    content = F.regexp_replace(
        F.coalesce(exact_column(text), F.lit("")), template.reserved, template.escaped
    )
    return turns_df.withColumns(
        {
            "rendered": F.concat(prefix, content, F.lit(template.closing)),
            "loss_start": F.when(
                exact_column(role) == template.trained_role, F.length(prefix)
            ),
        }
    )


def _parts(
    transcripts_df: DataFrame,
    conv_id: str,
    part: str,
    text: str,
    *extra_columns: Column,
) -> DataFrame:
    return transcripts_df.where(exact_column(text) != "").select(
        exact_column(conv_id).alias("conv_id"),
        F.coalesce(exact_column(part).cast("bigint"), F.lit(0)).alias("part"),
        F.split(exact_column(text), r"\r?\n").alias("lines"),
        *extra_columns,
    )


def _extract_marker(line: Column) -> Column:
    return F.lower(F.regexp_extract(line, _MARKER_PATTERN, 1))


def _marker_index(marker: Column, markers: Sequence[str]) -> Column:
    marker_to_index = {"": _NO_MARKER} | {
        name: index for index, name in enumerate(markers, _FIRST_MARKER)
    }
    lookup = F.map_from_arrays(
        F.lit(list(marker_to_index)), F.lit(list(marker_to_index.values()))
    )
    return F.coalesce(lookup[marker], F.lit(_RARE_MARKER))


def _encode_line_shape(line: Column) -> Column:
    """Encode a line's log4 length bucket and the classes of its first and last characters as one integer."""
    length_bucket = F.least(
        F.ceil(F.log(4.0, F.length(line) + 1)), F.lit(_N_LENGTHS - 1)
    )
    first_class = (
        F.when(line.rlike(r"^\p{Lu}"), 0)
        .when(line.rlike(r"^\p{L}"), 1)
        .when(line.rlike(r"^\s"), 2)
        .otherwise(3)
    )
    last_class = (
        F.when(line.endswith("."), 0)
        .when(line.endswith("?"), 1)
        .when(line.endswith(":"), 2)
        .otherwise(3)
    )
    return (
        (length_bucket * _N_BEGINNINGS + first_class) * _N_ENDINGS + last_class
    ).cast("int")


def _add_counts(matrix: np.ndarray, counts_df: DataFrame) -> None:
    for row, column, count in counts_df.collect():
        matrix[row, column] += count


def _counts_to_log_probs(counts: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.rint(
            _SCORE_UNITS_PER_NAT * np.log(counts / counts.sum(axis=axis, keepdims=True))
        )
