"""Registry of CLI jobs and the result checks that determine their exit codes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from scorewarden.config import Parameters
from scorewarden.errors import ContractError

MAX_ERROR_EXAMPLES = 5

JobFunction = Callable[..., DataFrame]
ResultCheck = Callable[[DataFrame, Parameters], None]


class Job(NamedTuple):
    """A job function and an optional result check that determines the exit code."""

    run: JobFunction
    gate: ResultCheck | None = None


JOBS: dict[str, Job] = {}


def job(function: JobFunction) -> JobFunction:
    """Register the function as a CLI command with the same name."""
    JOBS[function.__name__] = Job(function)
    return function


def checked_job(check_result: ResultCheck) -> Callable[[JobFunction], JobFunction]:
    """Like ``job``, but after reporting the result the CLI calls ``check_result``, which raises on failure."""

    def register(function: JobFunction) -> JobFunction:
        JOBS[function.__name__] = Job(function, check_result)
        return function

    return register


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``ContractError`` with a few example rows if ``violations_df`` is not empty."""
    examples = violations_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ContractError(
            f"{message}, for example: {'; '.join(str(row.asDict()) for row in examples)}"
        )


def all_passed(result: DataFrame, params: Parameters) -> None:
    """Raise ``ContractError`` if any check in the job's result failed."""
    require_no_violations(result.filter("NOT passed"), "checks have failed")


def has_rows(result: DataFrame, params: Parameters) -> None:
    """Raise ``ContractError`` if the result is empty. Used for jobs that return no rows on unusable input."""
    if result.isEmpty():
        raise ContractError(
            "there is no result: the data failed validation, is empty or lacks a class"
        )
