"""Transitions between a client's consecutive stays, and the probability of eventually being housed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    struct,
    when,
)

from hearthline.functions.enrollment import HOUSED, closing_date, outcome_is
from hearthline.operators.ordered import BlockedOrder
from hearthline.plans.common import (
    collect_code_rows,
    distinct_stays,
    filter_not_null,
    filter_source_programs,
    with_outcome,
)
from hearthline.sources.tables import InputTables

_STAY_ORDER = ("start_date", "end_date", "program_name")


def moves_between_programs(stays: DataFrame) -> DataFrame:
    """Compute the transition count, distinct clients, share of outbound transitions and mean gap per program pair.

    The gap is only measured from stays with a valid closing date, and is negative when the two stays overlap.
    """
    ordering = BlockedOrder("case_number", "start_date", _STAY_ORDER)
    transitions = filter_not_null(
        ordering.with_next(stays, "next", struct("program_name", "start_date")), "next"
    )
    return (
        transitions.groupBy(
            col("program_name").alias("from_program"),
            col("next.program_name").alias("to_program"),
        )
        .agg(
            F.count("*").alias("moves"),
            count_distinct("case_number").alias("clients"),
            avg(datediff("next.start_date", closing_date())).alias("avg_gap_days"),
        )
        .withColumn(
            "move_share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_program")),
        )
        .select(
            "from_program",
            "to_program",
            "moves",
            "clients",
            "move_share",
            "avg_gap_days",
        )
    )


def program_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client transitions between shelter programs and compute the mean gap between stays."""
    return moves_between_programs(distinct_stays(InputTables(spark, data_dir).shelter))


def steps_by_program(stays: DataFrame) -> DataFrame:
    """Count each program's closed stays: in total (`step_count`), `housed`, and by next program (`onward`).

    `stays` must have `dismissal_reason` and `exit_outcome` columns. Stays counted in neither `housed` nor
    `onward` represent clients lost to follow-up.
    """
    ordering = BlockedOrder(
        "case_number", "start_date", (*_STAY_ORDER, "dismissal_reason")
    )
    is_housed = outcome_is(HOUSED).eqNullSafe(True)
    return (
        ordering.with_next(stays, "next_program", col("program_name"))
        .filter(closing_date().isNotNull())
        .groupBy("program_name", when(~is_housed, col("next_program")).alias("target"))
        .agg(F.count("*").alias("steps"), count_if(is_housed).alias("housed"))
        .groupBy("program_name")
        .agg(
            F.sum("steps").alias("step_count"),
            F.sum("housed").alias("housed"),
            expr(
                "collect_list(struct(target, steps)) FILTER (WHERE target IS NOT NULL) AS onward"
            ),
        )
    )


def housing_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Compute the probability of reaching housing from each program, modeling `steps_by_program` as a Markov chain.

    The linear system has one unknown per program, regardless of the number of stays, and is solved on the driver.
    """
    programs = collect_code_rows(transition_counts, "programs")
    program_index = {
        program.program_name: position for position, program in enumerate(programs)
    }
    transition_matrix = np.zeros((len(programs), len(programs)))
    for source, program in enumerate(programs):
        for target, count in program.onward:
            if target in program_index:
                transition_matrix[source, program_index[target]] = (
                    count / program.step_count
                )
    direct_probs = np.array(
        [program.housed / program.step_count for program in programs]
    )
    result = {
        "program_name": pa.array(list(program_index), pa.string()),
        "step_count": pa.array(
            [program.step_count for program in programs], pa.int64()
        ),
        "housing_probability": pa.array(
            _solve_absorption_probabilities(transition_matrix, direct_probs),
            pa.float64(),
        ),
    }
    return transition_counts.sparkSession.createDataFrame(pa.table(result))


def eventual_housing_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shelter program's probability of leading to housing through any sequence of programs."""
    tables = InputTables(spark, data_dir)
    stays = distinct_stays(
        filter_source_programs(tables.shelter, tables.programs, "shelter"),
        "dismissal_reason",
    )
    return housing_probabilities(
        steps_by_program(with_outcome(stays, tables.reasons, "shelter"))
    )


def _solve_absorption_probabilities(
    transitions: np.ndarray, direct_probs: np.ndarray
) -> np.ndarray:
    """Return the minimal non-negative solution of x = direct_probs + transitions @ x.

    States that cannot reach housing have probability 0. Excluding them gives the system a unique solution.
    """
    can_reach = direct_probs > 0
    while (
        expanded := can_reach | (transitions @ can_reach > 0)
    ).sum() > can_reach.sum():
        can_reach = expanded
    probs = np.zeros(len(direct_probs))
    probs[can_reach] = np.linalg.solve(
        np.eye(can_reach.sum()) - transitions[np.ix_(can_reach, can_reach)],
        direct_probs[can_reach],
    )
    return probs.clip(0, 1)
