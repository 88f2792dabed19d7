"""Reference SQL statements for verifying job results."""

from pathlib import Path


def get_sql_statements() -> dict[str, str]:
    """Map each job name to DuckDB SQL that reproduces the job's result with default arguments.

    The SQL reads the input tables as views of the same names. It favors obvious correctness over
    performance and is meant for verifying results on small datasets.
    """
    files = sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
