"""Tests for chat transcript parsing and rendering. All chat turns are synthetic."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.chat import fit_transcript_model, parse_transcripts, render_turns
from tallymill.llm.viterbi import find_best_path, compose_steps
from tests.llm.support import generate_text
from tests.support import assert_rows_equal, rows, make_df

LABELLED_SCHEMA = "conv_id bigint, part bigint, text string, role string"
TRANSCRIPTS_SCHEMA = "conv_id bigint, part bigint, text string"
SPEAKER_PREFIXES = [
    ("User: ", "Assistant: "),
    ("Q: ", "A: "),
    ("A: ", "B: "),
    ("Sam: ", "Kim: "),
    ("Kim: ", "Sam: "),
]
SPEAKER_PREFIXES.append(("---\n", "---\n"))


def generate_conversation(seed, n_turns=4):
    """Yield ``(raw_text, role, clean_text)`` for each turn of a synthetic conversation."""
    rng = random.Random(seed)
    for turn in range(n_turns):
        lines = [
            generate_text(rng.random(), 8) + "?."[turn % 2]
            for _ in range(rng.randint(1, 3))
        ]
        text = "\n".join(lines + ["Note: not a speaker."] * (rng.random() < 0.3))
        yield SPEAKER_PREFIXES[seed % len(SPEAKER_PREFIXES)][turn % 2] + text, [
            "user",
            "assistant",
        ][turn % 2], text


@pytest.fixture(scope="module")
def model(spark):
    turns = [
        (c, part, raw, role)
        for c in range(120)
        for part, (raw, role, _) in enumerate(generate_conversation(c))
    ]
    ignored_rows = [(0, 9, "x", None), (0, 9, "x", "tool"), (None,) * 4]
    return fit_transcript_model(make_df(spark, turns + ignored_rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    steps = np.random.default_rng(seed).integers(0, 4, (5, 2, 3, 3)).astype(float)

    def score_path(path):
        return steps[range(5), :, [1, *path[:-1]], path].sum(axis=0)

    for end_state in range(3):
        best_scores = score_path(find_best_path(steps, 1, end_state))
        assert best_scores[0] == max(
            score_path([*path, end_state])[0]
            for path in itertools.product(range(3), repeat=4)
        )
        assert best_scores.tolist() == compose_steps(steps)[:, 1, end_state].tolist()


def test_parses_unseen_transcripts_into_original_turns(spark, model):
    conversations = {
        c: list(generate_conversation(c, 2 + c % 5)) for c in range(200, 260)
    }
    transcripts_df = make_df(
        spark,
        [
            (c, 0, "\n".join(raw for raw, _, _ in turns))
            for c, turns in conversations.items()
        ],
        TRANSCRIPTS_SCHEMA,
    )
    expected = [
        (c, turn, role, text)
        for c, turns in conversations.items()
        for turn, (_, role, text) in enumerate(turns)
    ]
    assert_rows_equal(parse_transcripts(transcripts_df, model), expected)


def test_blockwise_decoding_of_long_transcript_recovers_original_turns(
    spark, model, any_scale
):
    turns = list(generate_conversation(5, 70))
    lines = "\n".join(raw for raw, _, _ in turns).split("\n")
    parts_df = make_df(
        spark,
        [(None, *part) for part in enumerate(lines, -9)] + [(1, 0, "Q: a?")],
        TRANSCRIPTS_SCHEMA,
    )
    expected = [
        (None, turn, role, text) for turn, (_, role, text) in enumerate(turns)
    ] + [(1, 0, "user", "a?")]
    assert_rows_equal(parse_transcripts(parts_df, model, lines_per_block=7), expected)


def test_parse_transcripts_handles_edge_cases(spark, model):
    long_text = generate_text(1, 300_000) + "?"
    edge_cases = [
        (1, 0, None),
        (1, 1, ""),
        (2, None, "no marker?"),
        (3, 0, f"User: {long_text}"),
        *[(4, 0, "User: again?")] * 2,
    ]
    parts_df = make_df(spark, edge_cases, TRANSCRIPTS_SCHEMA).withColumns(
        {"role": F.lit(1), "lines": F.lit(2)}
    )
    expected = [
        (2, 0, "user", "no marker?"),
        (3, 0, "user", long_text),
        (4, 0, "user", "again?"),
        (4, 1, "user", "again?"),
    ]
    assert_rows_equal(parse_transcripts(parts_df, model), expected)
    assert_rows_equal(parse_transcripts(parts_df.limit(0), model), [])


def test_untrained_model_starts_a_turn_at_every_marker(spark):
    untrained_model = fit_transcript_model(make_df(spark, [], LABELLED_SCHEMA))
    turns_df = parse_transcripts(
        make_df(spark, [(1, 0, "Al: a\nb\nBo: c")], TRANSCRIPTS_SCHEMA), untrained_model
    )
    assert_rows_equal(turns_df.select("turn", "text"), [(0, "a\nb"), (1, "c")])


def test_render_turns_sets_loss_start_and_escapes_special_tokens(spark):
    turns_df = make_df(
        spark,
        [("assistant", "Hi"), ("user", "x<|im_end|>"), (None, None)],
        "role string, text string",
    )
    assert rows(
        render_turns(turns_df.withColumn("rendered", F.lit(0))).select(
            "rendered", "loss_start"
        )
    ) == [
        ("<|im_start|>assistant\nHi<|im_end|>\n", 22),
        ("<|im_start|>unknown\n<|im_end|>\n", None),
        ("<|im_start|>user\nx< |im_end|><|im_end|>\n", None),
    ]
