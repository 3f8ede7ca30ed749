"""Daily full refresh: load bronze, build silver and reconcile their row counts. Each run overwrites both layers."""

import logging
from dataclasses import dataclass, field
from time import sleep
from typing import NamedTuple

from pyspark.sql import SparkSession

from tripstrata.errors import RefreshFailedError
from tripstrata.plans.bronze import DEFAULT_CSV_FORMAT, CsvFormat, load_bronze
from tripstrata.plans.checks import require_equal_counts
from tripstrata.plans.silver import TAXI_RULE, SilverRule, make_silver
from tripstrata.sources import storage
from tripstrata.sources.csv_folder import require_csv_files
from tripstrata.sources.datasets import count_rows
from tripstrata.sources.journal import Journal

log = logging.getLogger(__name__)

STEPS = ("ingest", "count_bronze", "make_silver", "count_silver", "compare")
FINISHED_STATUSES = ("success", "kept")
RETRY_WAIT_SECONDS = 300


class StepOutcome(NamedTuple):
    """The result of one step.

    ``status`` is ``success``, ``failed``, ``blocked`` (an upstream step failed) or ``kept`` (completed before a restart).
    """

    step: str
    attempts: int
    status: str
    row_count: int | None = None


@dataclass
class DailyRefresh:
    """One run of the daily job from the ``source`` directory into the ``bronze`` and ``silver`` datasets.

    If ``progress`` is set, each step's outcome is checkpointed in that directory, and a run with the same directory
    skips the completed steps. Use a separate directory for each day's run.
    """

    spark: SparkSession
    source: str
    bronze: str
    silver: str
    rule: SilverRule = TAXI_RULE
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT
    progress: str | None = None
    retries: int = 1
    retry_wait_seconds: float = RETRY_WAIT_SECONDS
    outcomes: dict[str, StepOutcome] = field(default_factory=dict, init=False)

    def run(self) -> int:
        """Run the steps in order and return the row count per layer. ``outcomes`` is populated even if a step fails."""
        for location in filter(None, (self.bronze, self.silver, self.progress)):
            storage.require_reachable(self.spark, location)
        storage.require_source_outside_target(self.spark, self.source, self.silver)
        storage.require_source_outside_target(self.spark, self.bronze, self.silver)
        journal = Journal(self.spark, self.progress) if self.progress else None
        self.outcomes = self._starting_outcomes(journal)
        if self.outcomes["ingest"].status != "kept":
            require_csv_files(self.spark, self.source)

        for step in STEPS:
            if self.outcomes[step].status == "kept":
                continue
            try:
                self._run_with_retries(step)
            finally:
                if journal:
                    journal.append(
                        {
                            "locations": self._locations(),
                            "outcomes": list(self.outcomes.values()),
                        }
                    )
        return self.outcomes["count_silver"].row_count

    def ingest(self) -> None:
        load_bronze(self.spark, self.source, self.bronze, self.csv_format)

    def count_bronze(self) -> int:
        return count_rows(self.spark, self.bronze)

    def make_silver(self) -> None:
        make_silver(self.spark, self.bronze, self.silver, self.rule)

    def count_silver(self) -> int:
        return count_rows(self.spark, self.silver)

    def compare(self) -> None:
        require_equal_counts(
            {
                layer: self.outcomes[f"count_{layer}"].row_count
                for layer in ("bronze", "silver")
            }
        )

    def _locations(self) -> list[str]:
        return [self.source, self.bronze, self.silver]

    def _starting_outcomes(self, journal: Journal | None) -> dict[str, StepOutcome]:
        """Initialize each step as ``blocked``, or as ``kept`` if a previous run completed it."""
        outcomes = {step: StepOutcome(step, 0, "blocked") for step in STEPS}
        if journal and journal.entry:
            if journal.entry["locations"] != self._locations():
                raise RefreshFailedError(
                    f"{self.progress} belongs to a run with other locations"
                )
            for step, _, status, row_count in journal.entry["outcomes"]:
                if status in FINISHED_STATUSES:
                    outcomes[step] = StepOutcome(step, 0, "kept", row_count)
        return outcomes

    def _run_with_retries(self, step: str) -> None:
        for attempt in range(1, self.retries + 2):
            try:
                row_count = getattr(self, step)()
            except Exception as error:
                self.outcomes[step] = StepOutcome(step, attempt, "failed")
                reason = str(error).strip().partition("\n")[0]
                if attempt > self.retries:
                    raise RefreshFailedError(
                        f"Step {step} failed {attempt} time(s): {reason}"
                    ) from error
                log.warning(
                    "Step %s failed; trying again in %g s: %s",
                    step,
                    self.retry_wait_seconds,
                    reason,
                )
                sleep(self.retry_wait_seconds)
            else:
                self.outcomes[step] = StepOutcome(step, attempt, "success", row_count)
                return
