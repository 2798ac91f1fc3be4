"""Execute the stages of a job or daily run with retries, failure notifications and persisted run history."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from time import monotonic, sleep

from hireledger.errors import DataQualityError, MissingColumnsError, StageFailedError
from hireledger.jobs.history import FAILED, Attempt, save_attempts
from hireledger.jobs.release import PublishResult
from hireledger.session import run_concurrently
from hireledger.storage.scratch import scratch_scope
from hireledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Stage = Callable[[], object]
FailureCallback = Callable[[str, Exception], None]


@dataclass(frozen=True)
class Retry:
    """Retry policy with exponential backoff for failed stages. Data quality errors are not retried."""

    times: int = 3
    first_pause_seconds: float = 5.0

    def final_error(self, stage_name: str, stage: Stage) -> Exception | None:
        """Run the stage with retries and return the final exception, or None on success."""
        for attempt in range(self.times + 1):
            try:
                stage()
                break
            except Exception as error:
                if isinstance(error, DataQualityError) or attempt == self.times:
                    log.error("stage '%s' failed: %s", stage_name, error)
                    return error
                log.warning(
                    "stage '%s' failed and will be tried again: %s", stage_name, error
                )
                sleep(self.first_pause_seconds * 2**attempt)
        return None


DEFAULT_RETRY = Retry()
NO_RETRY = Retry(times=0)


class PipelineRun:
    """Run stages and track their attempts. `on_failure` is called once, as soon as a stage fails permanently."""

    def __init__(
        self, warehouse: Warehouse, retry: Retry, on_failure: FailureCallback | None
    ):
        self._spark = warehouse.spark
        self._retry = retry
        self._on_failure = on_failure
        self.attempts: dict[str, list[Attempt]] = {}
        self._results: dict[str, object] = {}

    def alone(self, stage_name: str, stage: Stage) -> object:
        """Run a single stage and return its result, or raise its final exception."""
        if (error := self._final_error(stage_name, stage)) is not None:
            raise error
        return self._results[stage_name]

    def side_by_side(self, stages: Mapping[str, Stage]) -> None:
        """Run stages concurrently, wait for all to finish, and raise `StageFailedError` if any failed."""
        errors = run_concurrently(
            self._spark,
            *(
                partial(self._final_error, *named_stage)
                for named_stage in stages.items()
            ),
        )
        failures = {
            stage_name: error
            for stage_name, error in zip(stages, errors, strict=True)
            if error is not None
        }
        if failures:
            raise StageFailedError(failures) from next(iter(failures.values()))

    def _final_error(self, stage_name: str, stage: Stage) -> Exception | None:
        error = self._retry.final_error(
            stage_name, partial(self._attempt, stage_name, stage)
        )
        if error is not None and self._on_failure:
            # A notification error must not mask the original stage failure.
            try:
                self._on_failure(stage_name, error)
                self.attempts[stage_name][-1].notified = True
            except Exception:
                log.exception(
                    "the notice that stage '%s' failed was not sent", stage_name
                )
        return error

    def _attempt(self, stage_name: str, stage: Stage) -> None:
        attempts = self.attempts.setdefault(stage_name, [])
        start_time = monotonic()
        attempts.append(
            attempt := Attempt(stage_name, len(attempts) + 1, datetime.now(UTC))
        )
        try:
            self._results[stage_name] = result = stage()
        except BaseException as error:
            attempt.outcome = (
                error.reason if isinstance(error, DataQualityError) else FAILED
            )
            attempt.message = f"{type(error).__name__}: {error}"
            if isinstance(error, MissingColumnsError):
                attempt.failed_dataset, attempt.missing_column = (
                    error.dataset,
                    ",".join(error.columns),
                )
            raise
        finally:
            attempt.seconds = monotonic() - start_time
        if isinstance(result, PublishResult):
            attempt.rentals_read, attempt.rentals_rejected = (
                result.rentals.read,
                result.rentals.rejected,
            )


@contextmanager
def recorded_run(
    warehouse: Warehouse,
    run_date: str,
    retry: Retry = NO_RETRY,
    on_failure: FailureCallback | None = None,
) -> Iterator[PipelineRun]:
    """Yield a pipeline run, then clean up its scratch tables and append it to `run_history`, even on failure."""
    run = PipelineRun(warehouse, retry, on_failure)
    try:
        with scratch_scope():
            yield run
    finally:
        # An error writing the history must not fail a successful run or mask the original exception.
        try:
            save_attempts(
                warehouse,
                run_date,
                [attempt for attempts in run.attempts.values() for attempt in attempts],
            )
        except Exception:
            log.exception("the history of run %s was not saved", run_date)
