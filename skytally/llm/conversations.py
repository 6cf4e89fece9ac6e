"""Repair the structure of chat conversations with a minimum-cost edit script.

A turn is ``blank`` if it contains only ASCII whitespace, otherwise a ``duplicate`` if an earlier
turn in the conversation has the same role and text, otherwise ``truncated`` unless it ends in
``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted. Roles are identified by their
first letter. `viterbi` chooses all other edits.

Conversations stream through the decoder after one shuffle. Those too large for one task are split
into segments. Each segment is first decoded from every entry state, and the resulting small
summaries determine the boundary states. The segments are then decoded in parallel, which gives
the same result as decoding the conversation unsplit.
"""

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm import viterbi
from skytally.llm.frames import column, settled
from skytally.llm.viterbi import EditCosts, Decoder, Step, Symbol, Trellis
from skytally.operators.groups import (
    find_hot_keys,
    number_large_groups,
    get_shuffle_partitions,
    with_group_totals,
)

MIN_SEGMENT_TURNS = 256
BATCH_ROWS = 4096
BATCH_CHARS = 1 << 22
FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SORT_COLUMNS = ["turn", "role", "text"]
_EDITED_TURN_SCHEMA = (
    "conv long, pos long, turn long, role string, fault string, edits string, cost long,"
    " roles array<string>, text string"
)
_METRIC_NAMES = ("turns", *FAULTS, "illegal", "cost")
_RUN_SCHEMA = (
    "conv long, pos long, first_turn long, last_turn long, first_role string, last_role string,"
    " tallies array<long>, audit string, lines string"
)
_REPORT_SCHEMA = (
    "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " audit string, repaired_sha256 string"
)


def compute_turn_edits(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``conv_id``, ``pos``, ``turn``, ``role``, ``fault`` and repair edits.

    ``edits`` holds the row's operation codes from the minimum-cost script, including inserts before
    it and, for the last row, after it. ``cost`` is their total cost, ``roles`` lists the roles of
    the resulting turns, and ``text`` is null if the row is deleted.

    Rows are ordered by turn (nulls first), role and text; duplicate rows all count. A null role or
    text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and rows with a null id form
    one conversation. Texts are compared in full regardless of length. Other columns are ignored,
    and empty input produces empty output.
    """
    rows = turns.select(
        column(id_col).cast("long").alias("conv"),
        column(turn_col).cast("long").alias("turn"),
        *[
            F.make_valid_utf8(
                F.coalesce(column(source_col).cast("string"), F.lit(""))
            ).alias(name)
            for name, source_col in (("role", role_col), ("text", text_col))
        ],
    )
    trellis = Trellis(costs)
    is_hot_key = find_hot_keys(rows, ["conv"])

    def decode(segments_df: DataFrame) -> DataFrame:
        sorted_df = segments_df.sortWithinPartitions("conv", "pos")
        return _map_partitions(
            sorted_df, lambda stream: _decode(stream, trellis), _EDITED_TURN_SCHEMA
        )

    edits_df = decode(_whole(rows if is_hot_key is None else rows.where(~is_hot_key)))
    if is_hot_key is not None:
        edits_df = edits_df.union(
            decode(_split_into_segments(rows.where(is_hot_key), trellis))
        )
    return edits_df.withColumnRenamed("conv", "conv_id")


def apply_turn_edits(edits_df: DataFrame) -> DataFrame:
    """Return the repaired turns: ``role`` and ``text`` keyed by ``conv_id``, ``pos`` and ``step``.

    ``edit`` indicates whether a turn was kept (K), assigned another role (R) or inserted (I).
    """
    exploded_df = edits_df.select("*", F.posexplode("roles").alias("step", "to"))
    edit_expr = "substr(replace(edits, 'D'), step + 1, 1)"
    text_expr = f"IF({edit_expr} = 'I', '', text) AS text"
    return exploded_df.selectExpr(
        "conv_id", "pos", "step", f"{edit_expr} AS edit", "to AS role", text_expr
    )


def build_repair_report(edits_df: DataFrame) -> DataFrame:
    """Summarize faults and repairs per conversation from the output of `compute_turn_edits`.

    ``gaps`` counts missing turn numbers, each `FAULTS` column counts rows with that fault, and
    ``illegal`` counts adjacent role pairs not in `VALID_ROLE_TRANSITIONS`. ``audit`` is the edit
    script and ``cost`` is its total cost. ``repaired_sha256`` hashes the repaired ``role:text``
    lines, joined by newlines.

    Runs of consecutive rows are pre-aggregated within each partition. The hash must be computed
    sequentially, so a conversation's runs then stream through a single task, one at a time.
    """
    lines_expr = """array_join(transform(roles, (role, step) -> concat(role, ':',
        IF(substr(replace(edits, 'D'), step + 1, 1) = 'I', '', text), '\\n')), '') AS lines"""
    rows = edits_df.selectExpr(
        "conv_id AS conv",
        "pos",
        "turn",
        "left(role, 1) AS role",
        "fault",
        "edits",
        "cost",
        lines_expr,
    )
    runs_df = (
        _map_partitions(rows, _aggregate_runs, _RUN_SCHEMA)
        .repartition("conv")
        .sortWithinPartitions("conv", "pos")
    )
    return _map_partitions(runs_df, _merge_runs, _REPORT_SCHEMA).withColumnRenamed(
        "conv", "conv_id"
    )


def _with_fault(rows: DataFrame) -> DataFrame:
    last_char = F.right(F.btrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last_char == "", "blank").when(F.col("seen"), "duplicate")
    return rows.withColumn(
        "fault", fault.when(~last_char.isin(*".!?"), "truncated")
    ).drop("seen")


def _whole(rows: DataFrame) -> DataFrame:
    """Prepare each conversation as a single segment with an unconstrained exit state."""
    occurrence = F.row_number().over(
        Window.partitionBy("conv", "role", "text").orderBy("turn")
    )
    pos = (
        F.row_number()
        .over(Window.partitionBy("conv").orderBy(*_SORT_COLUMNS, "seen"))
        .cast("long")
        - 1
    )
    numbered_df = (
        rows.repartition("conv")
        .withColumn("seen", occurrence > 1)
        .withColumn("pos", pos)
    )
    boundary_cols = {"entry": F.lit(viterbi.START), "exit": F.lit(None).cast("int")}
    return _with_fault(numbered_df).withColumns({"segment": F.lit(0), **boundary_cols})


def _split_into_segments(rows: DataFrame, trellis: Trellis) -> DataFrame:
    """Split conversations into segments and attach the optimal entry and exit states.

    A conversation has at most as many segments as there are shuffle partitions.
    """
    length_expr = f"greatest(ceil(group_size / {get_shuffle_partitions(rows)}), {MIN_SEGMENT_TURNS})"
    numbered_df = number_large_groups(rows, ["conv"], _SORT_COLUMNS)
    first_seen_df = with_group_totals(
        numbered_df, ["conv", "role", "text"], ["pos"], first=(F.min("pos"), F.min)
    )
    derived_cols = f"pos div {length_expr} AS segment", "pos > first AS seen"
    segments_df = settled(
        _with_fault(first_seen_df.selectExpr(*rows.columns, "pos", *derived_cols))
    )

    def repartition_by_segment(df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(rows), "conv", "segment")

    def summarize_segments(stream: Iterator[dict]) -> Iterator[tuple]:
        for key, turns in groupby(stream, itemgetter("conv", "segment")):
            decoders = [Decoder(trellis, entry_state) for entry_state in viterbi.STATES]
            for symbol in map(_turn_to_symbol, turns):
                for decoder in decoders:
                    decoder.push(symbol)
            yield *key, [decoder.outcomes() for decoder in decoders]

    def resolve_boundaries(stream: Iterator[dict]) -> Iterator[tuple]:
        for conv, summaries in groupby(stream, itemgetter("conv")):
            states = viterbi.find_boundary_states(
                [row["outcomes"] for row in summaries], trellis.costs
            )
            for segment, boundary_states in enumerate(
                zip(states, [*states[1:-1], None])
            ):
                yield conv, segment, *boundary_states

    symbols_df = repartition_by_segment(segments_df.drop("text")).sortWithinPartitions(
        "conv", "pos"
    )
    summaries_df = _map_partitions(
        symbols_df,
        summarize_segments,
        "conv long, segment long, outcomes array<array<array<long>>>",
    )
    sorted_df = summaries_df.repartition("conv").sortWithinPartitions("conv", "segment")
    boundaries_df = _map_partitions(
        sorted_df, resolve_boundaries, "owner long, number long, entry int, exit int"
    )
    join_condition = F.col("conv").eqNullSafe(F.col("owner")) & (
        F.col("segment") == F.col("number")
    )
    return repartition_by_segment(
        segments_df.join(boundaries_df.hint("merge"), join_condition).drop(
            "owner", "number"
        )
    )


def _turn_to_symbol(turn: dict) -> Symbol:
    role = viterbi.STATE_BY_ROLE_INITIAL.get(turn["role"][:1])
    fault = turn["fault"]
    return Symbol(role, fault in ("blank", "duplicate"), fault == "truncated")


def _decode(stream: Iterator[dict], trellis: Trellis) -> Iterator[tuple]:
    """Decode each segment, buffering turns only until their edits are final.

    A null exit state marks the last segment of a conversation.
    """
    for (*_, entry_state, exit_state), turns in groupby(
        stream, itemgetter("conv", "segment", "entry", "exit")
    ):
        decoder = Decoder(trellis, entry_state)
        pending_turns = deque()
        resolved_steps = []
        for turn in turns:
            for step in resolved_steps:
                yield _build_edited_row(pending_turns.popleft(), step, trellis.costs)
            symbol = _turn_to_symbol(turn)
            pending_turns.append(turn | {"text": None} if symbol.must_go else turn)
            resolved_steps = decoder.push(symbol)
        final_state = decoder.best_end() if exit_state is None else exit_state
        *steps, last = resolved_steps + decoder.finish(final_state)
        closing_edits = viterbi.CLOSING_EDITS[final_state] if exit_state is None else ""
        for turn, step in zip(
            pending_turns, [*steps, Step(last.state, last.edits + closing_edits)]
        ):
            yield _build_edited_row(turn, step, trellis.costs)


def _build_edited_row(turn: dict, step: Step, costs: EditCosts) -> tuple:
    state, roles = step.state, []
    for edit in step.edits.replace("D", ""):
        state = (
            viterbi.STATE_BY_ROLE_INITIAL[turn["role"][0]]
            if edit == "K"
            else viterbi.next_speaker(state)
        )
        roles.append(turn["role"] if edit == "K" else viterbi.ROLE_BY_STATE[state])
    input_values = [turn[name] for name in ("conv", "pos", "turn", "role", "fault")]
    cost = costs.of(step.edits, turn["fault"] == "truncated")
    return (
        *input_values,
        step.edits,
        cost,
        roles,
        None if "D" in step.edits else turn["text"],
    )


class _RunAccumulator:
    """Accumulate metrics over consecutive rows of a conversation."""

    def __init__(self, first_role: str):
        self.tallies, self.audit = Counter(), []
        self.first_role, self.last_role = first_role, None
        self.first_turn = self.last_turn = None

    def extend(self, turns: tuple, roles: tuple, metrics: dict, audit: str) -> None:
        """Add the next run of rows, given its first and last turn numbers and role initials."""
        self.tallies.update(metrics)
        if turns[0] is not None:
            self.tallies["turns"] -= turns[0] == self.last_turn
            self.first_turn = turns[0] if self.first_turn is None else self.first_turn
            self.last_turn = turns[1]
        if self.last_role is not None:
            self.tallies["illegal"] += (
                self.last_role + roles[0] not in VALID_ROLE_TRANSITIONS
            )
        self.last_role = roles[1]
        self.audit.append(audit)


def _aggregate_runs(stream: Iterator[dict]) -> Iterator[tuple]:
    for run in _runs(stream):
        acc = _RunAccumulator(run[0]["role"])
        for row in run:
            metrics = {
                "turns": int(row["turn"] is not None),
                row["fault"]: 1,
                "cost": row["cost"],
            }
            acc.extend((row["turn"],) * 2, (row["role"],) * 2, metrics, row["edits"])
        bounds = acc.first_turn, acc.last_turn, acc.first_role, acc.last_role
        texts = "".join(acc.audit), "".join(row["lines"] for row in run)
        yield run[0]["conv"], run[0]["pos"], *bounds, [
            acc.tallies[name] for name in _METRIC_NAMES
        ], *texts


def _runs(stream: Iterator[dict]) -> Iterator[list[dict]]:
    """Yield size-limited runs of rows that are consecutive in both the stream and conversation."""
    run, run_chars = [], 0
    for row in stream:
        is_full = len(run) >= BATCH_ROWS or run_chars >= BATCH_CHARS
        if (
            is_full
            or run
            and (row["conv"], row["pos"]) != (run[-1]["conv"], run[-1]["pos"] + 1)
        ):
            yield run
            run, run_chars = [], 0
        run.append(row)
        run_chars += len(row["lines"])
    if run:
        yield run


def _merge_runs(stream: Iterator[dict]) -> Iterator[tuple]:
    for conv, runs in groupby(stream, itemgetter("conv")):
        acc, digest, separator = _RunAccumulator(""), hashlib.sha256(), ""
        for run in runs:
            bounds = (run["first_turn"], run["last_turn"]), (
                run["first_role"],
                run["last_role"],
            )
            acc.extend(*bounds, dict(zip(_METRIC_NAMES, run["tallies"])), run["audit"])
            if run["lines"]:
                digest.update((separator + run["lines"][:-1]).encode())
                separator = "\n"
        num_turns, *counts = (acc.tallies[name] for name in _METRIC_NAMES)
        gaps = acc.last_turn - acc.first_turn + 1 - num_turns if num_turns else 0
        yield conv, gaps, *counts, "".join(acc.audit), digest.hexdigest()


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Apply a generator to each partition's rows in order, emitting size-limited Arrow batches."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, batch_chars = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            results.append(result)
            batch_chars += sum(len(value) for value in result if isinstance(value, str))
            if len(results) >= BATCH_ROWS or batch_chars >= BATCH_CHARS:
                yield pa.record_batch(list(zip(*results)), schema=arrow_schema)
                results, batch_chars = [], 0
        if results:
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)
