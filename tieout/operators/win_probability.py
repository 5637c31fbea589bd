"""Win probability per rep and stage, from an absorbing Markov chain of observed transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tieout.catalog import CLOSED_LOST, CLOSED_WON, WORKING_STAGES
from tieout.distributed.ordered import with_next_value
from tieout.operators.stages import STAY_ORDER, dedup_stage_history

_STATES = (*WORKING_STAGES, CLOSED_WON, CLOSED_LOST)
_ALL_STATE_INDICES = range(len(_STATES))
_WORKING_STATE_INDICES = range(len(WORKING_STAGES))
_WON = _STATES.index(CLOSED_WON)
_LOST = _STATES.index(CLOSED_LOST)


def count_stage_transitions(history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count each rep's transitions from a working ``stage`` to a ``next_stage``."""
    intervals = dedup_stage_history(history).filter(
        col("entered_at").isNotNull() & col("stage").isin(*_STATES)
    )
    owners = opportunities.select("opportunity_id", "rep_id").dropna()
    return (
        with_next_value(
            intervals, ["opportunity_id"], STAY_ORDER, "stage", sized_like=history
        )
        .filter(col("stage").isin(*WORKING_STAGES) & col("next_stage").isNotNull())
        .groupBy("opportunity_id", "stage", "next_stage")
        .count()
        .join(owners, "opportunity_id")
        .groupBy("rep_id", "stage", "next_stage")
        .agg(F.sum("count").alias("moves"))
    )


def stage_win_probability(history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Compute the probability of eventually winning from each stage, given each rep's transitions.

    Transition counts are pivoted into one row per rep, and the working stages are eliminated from
    all rows at once. State elimination solves the chain exactly, including cycles. It uses no
    subtraction, so the probability is exactly 0 when the won state is unreachable.
    """

    def build_count_expr(source: int, target: int) -> str:
        condition = f"stage = '{_STATES[source]}' AND next_stage = '{_STATES[target]}'"
        return f"CAST(sum(IF({condition}, moves, 0)) AS DOUBLE) AS {_transition_column_name(source, target)}"

    transition_matrices = (
        count_stage_transitions(history, opportunities)
        .groupBy("rep_id")
        .agg(
            *(
                expr(build_count_expr(source, target))
                for source in _WORKING_STATE_INDICES
                for target in _ALL_STATE_INDICES
            )
        )
        .selectExpr(
            "*",
            *(
                f"{_row_sum_expr(source, _ALL_STATE_INDICES)} AS moves_{source}"
                for source in _WORKING_STATE_INDICES
            ),
        )
    )
    for state in _WORKING_STATE_INDICES:
        transition_matrices = _eliminate_state(transition_matrices, state)

    stack_args = ", ".join(
        f"'{_STATES[state]}', CAST(moves_{state} AS BIGINT), least({_transition_column_name(state, _WON)}, 1d)"
        for state in _WORKING_STATE_INDICES
    )
    return transition_matrices.selectExpr(
        "rep_id",
        f"stack({len(_WORKING_STATE_INDICES)}, {stack_args}) AS (stage, move_count, win_probability)",
    ).filter("move_count > 0")


def _eliminate_state(transition_matrices: DataFrame, state: int) -> DataFrame:
    """Redistribute transitions into ``state`` over its successors, weighted by exit probability."""
    remaining_states = _ALL_STATE_INDICES[state + 1 :]
    outgoing_total = _row_sum_expr(state, remaining_states)
    updates = {}
    for target in remaining_states:
        # Treat a deal that can never leave this state as lost.
        fallback_prob = "1d" if target == _LOST else "0d"
        exit_prob = f"coalesce(try_divide({_transition_column_name(state, target)}, {outgoing_total}), {fallback_prob})"
        for source in _WORKING_STATE_INDICES:
            new_weight = f"{_transition_column_name(source, target)} + {_transition_column_name(source, state)} * {exit_prob}"
            updates[_transition_column_name(source, target)] = expr(
                exit_prob if source == state else new_weight
            )
    return transition_matrices.withColumns(updates)


def _transition_column_name(source: int, target: int) -> str:
    return f"from_{source}_to_{target}"


def _row_sum_expr(source: int, targets: range) -> str:
    return " + ".join(_transition_column_name(source, target) for target in targets)
