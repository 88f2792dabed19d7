"""Looking at query plans."""

import contextlib
import io
import threading

from pyspark.sql import DataFrame

_STDOUT_LOCK = threading.Lock()


def get_query_plan(rows: DataFrame) -> str:
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def get_executed_nodes(rows: DataFrame) -> list[str]:
    """The operators of the plan that adaptive execution ended with. A reused exchange appears once."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain()
    final_plan = text.getvalue().partition("== Initial Plan ==")[0]
    return [line.lstrip(" :+-*()0123456789") for line in final_plan.splitlines()]
