"""Build lookup tables for callers that define their code mappings in Python dictionaries."""

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthline.sources.schemas import SCHEMAS


def build_program_table(
    spark: SparkSession,
    pool_types: Mapping[str, str] | None = None,
    shelter_types: Mapping[str, str] | None = None,
    chronic_programs: Collection[str] = (),
) -> DataFrame:
    """Build the program lookup table from the household type of each pool and shelter program."""
    pool = pool_types or {}
    shelter = shelter_types or {}
    rows = [
        (name, None, pool.get(name), shelter.get(name), name in chronic_programs)
        for name in {**pool, **shelter}
    ]
    return _table(spark, "program_types", rows)


def build_reason_table(
    spark: SparkSession,
    outcomes: Mapping[str, str],
    shelter_additions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the dismissal reason lookup table from the pool outcomes and any shelter-specific additions."""
    shelter_outcomes = {**outcomes, **(shelter_additions or {})}
    return _table(
        spark,
        "exit_reasons",
        [
            (reason, outcomes.get(reason), shelter_outcomes[reason])
            for reason in shelter_outcomes
        ],
    )


def _table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create the DataFrame through Arrow so the optimizer has an accurate size estimate."""
    arrow_types = {"string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema(
        [
            (column, arrow_types[sql_type])
            for column, sql_type in SCHEMAS[table_name].items()
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
