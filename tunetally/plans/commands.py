"""Back-office entry point that runs a sequence of named jobs against one dataset."""

import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import Month
from tunetally.operators.frames import union_all
from tunetally.operators.ledger import book_totals
from tunetally.plans import (
    billing,
    collaborations,
    editing,
    lookups,
    models,
    plays,
    quality,
    reports,
    settlement,
    statements,
    transfer,
)
from tunetally.sources.dataset import Dataset
from tunetally.streaming import jobs as streams

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    transfer,
    settlement,
    billing,
    statements,
    reports,
    plays,
    lookups,
    editing,
    quality,
    collaborations,
    models,
    streams,
)

# Job registry: every public function in these modules whose first parameters are `spark`, `path`.
COMMANDS: dict[str, Job] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "path"]
}

# A trial sequence that pays the month twice through different jobs and includes an unknown command.
DEFAULT_COMMAND_SEQUENCE = (
    "collect_subscriptions",
    "pay_earners",
    "refresh",
    "settle_month",
    "revenue_total",
)


@dataclass(frozen=True)
class StepResult:
    """The result of one executed command. `result` is None for an unknown command."""

    number: int
    command: str
    result: DataFrame | None

    def save(self, output_dir: str) -> None:
        """Write the result as Parquet to a new subdirectory named after the step."""
        if self.result is not None:
            self.result.write.parquet(f"{output_dir}/{self.number:02d}-{self.command}")


def run_commands(
    data: Dataset, month: Month, commands: Sequence[str], options: Mapping[str, Any]
) -> Iterator[StepResult]:
    """Run the commands in order, yielding each result as soon as its changes are committed.

    Each job receives `month` and the `options` only where its signature accepts them. Unknown
    commands are skipped. An error aborts the sequence without rolling back earlier commits.
    """
    params_by_command = {
        name: inspect.signature(COMMANDS[name]).parameters
        for name in COMMANDS.keys() & commands
    }
    if unused_options := set(options).difference(*params_by_command.values()):
        raise TypeError(
            f"none of the commands takes {', '.join(sorted(unused_options))}"
        )
    if data.version == 0:
        data.publish()
    available_kwargs = {"month": month, **options}
    for step_number, command in enumerate(commands, 1):
        if command in params_by_command:
            job_kwargs = {
                name: value
                for name, value in available_kwargs.items()
                if name in params_by_command[command]
            }
            yield StepResult(
                step_number,
                command,
                COMMANDS[command](data.spark, data.root, **job_kwargs),
            )
        else:
            log.warning("skipping the unknown command %r", command)
            yield StepResult(step_number, command, None)


def run_command_sequence(
    spark: SparkSession,
    path: str,
    month: Month = OPEN_MONTH,
    commands: Sequence[str] | None = None,
    output: str | None = None,
    **options: Any,
) -> DataFrame:
    """Run the commands in order and return each ledger book's all-time total after every step.

    If `output` is given, every result is saved there. Otherwise only the results of read-only
    commands are saved, in the dataset's `reports` directory. If `commands` is omitted,
    `DEFAULT_COMMAND_SEQUENCE` is used, which is allowed only on an export with no published version.
    """
    data = Dataset.open(spark, path)
    if commands is None:
        if data.version > 0:
            raise ValueError(
                "name the commands; the rehearsal would really pay twice here"
            )
        commands = DEFAULT_COMMAND_SEQUENCE
    output_dir = output or f"{data.root}/reports/{uuid4().hex}"
    previous_version = max(data.version, 1)
    totals_dfs = []
    for step in run_commands(data, month, commands, options):
        latest_data = Dataset.open(spark, data.root)
        if output or latest_data.version == previous_version:
            step.save(output_dir)
        previous_version = latest_data.version
        totals_dfs.append(_book_totals_after_step(step, latest_data))
    return (
        union_all(totals_dfs)
        if totals_dfs
        else _book_totals_after_step(StepResult(0, "", None), data).limit(0)
    )


def _book_totals_after_step(step: StepResult, data: Dataset) -> DataFrame:
    totals_df = book_totals(data["ledgers"])
    return totals_df.select(
        lit(step.number).alias("step"),
        lit(step.command).alias("command"),
        *(col(book).alias(f"{book}_total") for book in totals_df.columns),
    )
