"""Trace chains of direct transfers between programs.

A stay is a transfer if an earlier stay in another program closed on its start date or the day before.
On any given day, only two of a client's stays can be that predecessor: the top-ranked candidate and the
top-ranked one from a different program. Traversing the chains through these candidates therefore needs at
most two rows per client and calendar day, regardless of how many stays the client has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    expr,
    row_number,
    sort_array,
    struct,
    when,
)

from hearthline.functions.enrollment import STAY_COLUMNS, closing_date
from hearthline.operators.ranking import top_n_per_key
from hearthline.plans.common import distinct_stays
from hearthline.sources.folders import materialize
from hearthline.sources.tables import InputTables

# Pointer doubling over one client's array of candidates: after k iterations each entry points 2^k links back.
_FOLLOW_TO_ORIGIN = """
    aggregate(
        sequence(0, int(log2(size(links)))),
        transform(links, link -> struct(link.parent AS parent, int(link.parent <> link.slot) AS hops)),
        (paths, pass) -> transform(
            paths, path -> struct(paths[path.parent].parent AS parent, path.hops + paths[path.parent].hops AS hops)
        )
    )
"""
_WITH_ORIGIN = """
    inline(zip_with(links, paths, (link, path) -> struct(
        link.day AS day,
        link.choice AS choice,
        link.program_name AS program_name,
        links[path.parent].program_name AS origin_program,
        links[path.parent].start_date AS origin_start_date,
        path.hops AS transfers
    )))
"""


def with_chain_origin(stays: DataFrame) -> DataFrame:
    """Add the program and start date of the first stay in each chain, and the number of `transfers` since."""
    candidates = materialize(_predecessor_candidates(stays), "handovers")
    parent_index = coalesce("predecessor.slot", "slot").alias("parent")
    link = struct("slot", parent_index, "day", "choice", "program_name", "start_date")
    candidate_origins = (
        _with_predecessor(candidates, candidates, "slot")
        .groupBy("case_number")
        .agg(sort_array(collect_list(link)).alias("links"))
        .withColumn("paths", expr(_FOLLOW_TO_ORIGIN))
        .selectExpr("case_number", _WITH_ORIGIN)
    )
    return _with_predecessor(
        stays, candidate_origins, "origin_program", "origin_start_date", "transfers"
    ).selectExpr(
        *STAY_COLUMNS,
        "coalesce(predecessor.origin_program, program_name) AS origin_program",
        "coalesce(predecessor.origin_start_date, start_date) AS origin_start_date",
        "coalesce(predecessor.transfers + 1, 0) AS transfers",
    )


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shelter stay back through direct transfers to the first stay in its chain."""
    return with_chain_origin(distinct_stays(InputTables(spark, data_dir).shelter))


def _predecessor_candidates(stays: DataFrame) -> DataFrame:
    """Return the top two predecessor candidates for each `day` on which a client starts a stay.

    `choice` ranks them by latest end date, then latest start date, then program name ascending.
    `slot` is a zero-based row index within each client.
    """
    start_days = stays.selectExpr("case_number", "start_date AS day")
    best_per_program = (
        stays.filter(closing_date().isNotNull())
        .withColumn("day", explode(array("end_date", date_add("end_date", 1))))
        .filter("start_date < day")
        .join(start_days, ["case_number", "day"], "left_semi")
        .groupBy("case_number", "day", "program_name")
        .agg(F.max(struct("end_date", "start_date")).alias("dates"))
    )
    row_index = (
        row_number().over(Window.partitionBy("case_number").orderBy("day", "choice"))
        - 1
    )
    candidates = top_n_per_key(
        best_per_program,
        ["case_number", "day"],
        [desc("dates"), "program_name"],
        2,
        "choice",
    )
    return candidates.select(
        "case_number",
        "day",
        "choice",
        "program_name",
        "dates.start_date",
        row_index.alias("slot"),
    )


def _with_predecessor(
    stays: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Add a `predecessor` struct with `columns` from the candidate that precedes each stay, or null if none does."""
    candidate_struct = struct("program_name", *columns)
    pivoted_candidates = candidates.groupBy(
        "case_number", col("day").alias("start_date")
    ).agg(
        F.max(when(col("choice") == 1, candidate_struct)).alias("best"),
        F.max(when(col("choice") == 2, candidate_struct)).alias("runner_up"),
    )
    return (
        stays.join(pivoted_candidates, ["case_number", "start_date"], "left")
        .withColumn(
            "predecessor",
            expr("if(best.program_name <> program_name, best, runner_up)"),
        )
        .drop("best", "runner_up")
    )
