"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.llm import conversations, viterbi
from skytally.llm.viterbi import Decoder, Symbol, Trellis
from tests.by_hand import group_by
from tests.compare import assert_same_rows
from tests.llm import repairs_by_hand as by_hand
from tests.llm.corpora import create_df, prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant", "system", "tool"]
TEXTS = ["", "Same.", "Whole {}.", "Whole {}!", "Whole {}? \n", "Cut {}"]

conversation_strategy = st.lists(
    st.tuples(st.sampled_from(ROLES), st.sampled_from(TEXTS)), max_size=25
).map(lambda turns: [(role, text.format(n)) for n, (role, text) in enumerate(turns)])


def symbols(turns):
    return [
        Symbol(
            viterbi.STATE_BY_ROLE_INITIAL.get(role[0]),
            defect in ("blank", "duplicate"),
            defect == "truncated",
        )
        for (role, _), defect in zip(turns, by_hand.find_defects(turns))
    ]


def run_decoder(some, entry=viterbi.START):
    decoder = Decoder(Trellis(), entry)
    return decoder, [step for symbol in some for step in decoder.push(symbol)]


def script(some, entry=viterbi.START, end=None):
    decoder, steps = run_decoder(some, entry)
    state = decoder.best_end() if end is None else end
    edits = "".join(step.edits for step in steps + decoder.finish(state))
    return edits + viterbi.CLOSING_EDITS[state] * (end is None)


def test_short_conversations_match_brute_force():
    turn_variants = list(product(ROLES, ["", "Whole.", "Cut"]))
    for turns in (
        turns for length in range(3) for turns in product(turn_variants, repeat=length)
    ):
        best = by_hand.brute_force_edit_script(turns)
        assert (
            by_hand.find_best_edit_script(turns) == best
            and script(symbols(turns)) == best[1]
        )


@settings(max_examples=500, deadline=None)
@given(conversation_strategy, st.integers(1, 5))
def test_segmented_decoding_matches_full_decoding(turns, length):
    expected = by_hand.find_best_edit_script(turns)[1]
    sequence = symbols(turns)
    assert script(sequence) == expected
    segments = [
        sequence[start : start + length] for start in range(0, len(sequence), length)
    ]
    outcomes = [
        [run_decoder(segment, entry)[0].outcomes() for entry in viterbi.STATES]
        for segment in segments
    ]
    states = viterbi.find_boundary_states(outcomes, viterbi.EditCosts())
    assert "".join(map(script, segments, states, [*states[1:-1], None])) == expected


def test_decoder_emits_edits_incrementally():
    rng = random.Random(0)
    decoder = Decoder(Trellis())
    num_pending = 0
    for n in range(50_000):
        role = (viterbi.USER, viterbi.ASSISTANT)[n % 2 if rng.random() < 0.9 else 0]
        num_pending += 1 - len(decoder.push(Symbol(role, rng.random() < 0.1)))
        assert num_pending < 50


def test_persistent_ties_are_broken_lexicographically():
    turns = [("user", f"Question {n}?") for n in range(1501)]
    for variant in (turns, turns[:-1], [*turns, ("assistant", "Answer.")]):
        assert script(symbols(variant)) == by_hand.find_best_edit_script(variant)[1]
    assert script([Symbol(viterbi.USER)] * 200_000) == "KR" * 100_000


def make_edge_case_turns():
    rng = random.Random(1)

    def make_row(conv_id, turn):
        role = rng.choice([ROLES[turn % 2]] * 8 + [*ROLES, None, "", "Agent", "admin"])
        text = rng.choice([*TEXTS, "Whole {}.", "Whole {}.", " \t", "\xa0", "é\n{}."])
        turn_number = rng.choice([turn] * 12 + [turn - 1, None])
        return (
            conv_id,
            turn_number,
            role,
            text.format(turn) if rng.random() < 0.95 else None,
        )

    rows = [
        make_row(conv_id, turn) for conv_id in range(60) for turn in range(conv_id % 9)
    ]
    rows += [make_row(conv_id, turn) for conv_id in (None, 100) for turn in range(400)]
    rows += [(101, n, "user", prose(0, 120_000) + "." * (n // 2)) for n in range(3)]
    return rows + rows[:5]


def test_repairs_edge_case_rows_and_long_conversations(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(conversations, "MIN_SEGMENT_TURNS", 10)
    monkeypatch.setattr(conversations, "BATCH_ROWS", 6)
    rows = make_edge_case_turns()
    groups = {
        conv_id: [row[1:] for row in conv_rows]
        for conv_id, conv_rows in group_by(rows, lambda row: row[0]).items()
    }
    edits_df = conversations.compute_turn_edits(
        create_df(spark, rows, TURNS_SCHEMA)
    ).cache()
    expected = [
        (conv_id, *by_hand.expected_report(conv_rows))
        for conv_id, conv_rows in groups.items()
    ]
    assert_same_rows(conversations.build_repair_report(edits_df), expected)
    assert_same_rows(
        conversations.build_repair_report(edits_df.repartition(3)), expected
    )

    repaired = conversations.apply_turn_edits(edits_df).orderBy("pos", "step").collect()
    for conv_id, conv_rows in groups.items():
        expected_turns = by_hand.find_best_edit_script(
            [row[1:] for row in by_hand.sort_turns(conv_rows)]
        )[2]
        assert (
            tuple((row.role, row.text) for row in repaired if row.conv_id == conv_id)
            == expected_turns
        )
    partition_counts = (
        edits_df.filter("conv_id = 100")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_counts) > 3
    edits_df.unpersist()


def test_repair_report_matches_known_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 5, "user", "Good morn"),
    ]
    edits_df = conversations.compute_turn_edits(create_df(spark, rows, TURNS_SCHEMA))
    [report] = conversations.build_repair_report(edits_df).collect()
    assert report[:8] == (1, 2, 0, 1, 1, 2, 6, "KKDR")


def test_empty_input_returns_no_rows(spark):
    edits_df = conversations.compute_turn_edits(create_df(spark, [], TURNS_SCHEMA))
    assert conversations.build_repair_report(edits_df).collect() == []


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError):
        Trellis(viterbi.EditCosts(insert=0))
