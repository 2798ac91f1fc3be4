"""Exceptions that abort a pipeline run."""

from collections.abc import Mapping, Sequence


class DataQualityError(Exception):
    """Base class for data quality failures that block publishing. Not retryable with the same input."""

    reason = "bad_data"


class MissingColumnsError(DataQualityError):
    """Raised when the feed `dataset` is missing `columns` required by a job."""

    reason = "missing_column"

    def __init__(self, dataset: str, columns: Sequence[str], file: str | None = None):
        self.dataset = dataset
        self.columns = tuple(columns)
        source = f"{dataset} ({file})" if file else dataset
        super().__init__(f"{source} lacks the required columns {', '.join(columns)}")


class TooManyRejectsError(DataQualityError):
    """Raised when a feed's rejection rate is too high for the remaining rows to give reliable metrics."""

    reason = "too_many_rejects"


class EmptyOutputError(DataQualityError):
    """Raised when a table required by downstream consumers is empty."""

    reason = "empty_output"


class SchemaMismatchError(DataQualityError):
    """Raised when a published table has a missing, extra or incorrectly typed column."""

    reason = "schema_mismatch"


class NoTrainingDataError(DataQualityError):
    """Raised when a model's training set is empty."""

    reason = "no_training_data"


class StageFailedError(Exception):
    """Raised when one or more stages of a run fail. `failures` maps each stage name to its last error."""

    def __init__(self, failures: Mapping[str, Exception]):
        self.failures = dict(failures)
        super().__init__(
            "; ".join(
                f"stage '{name}' failed: {error}" for name, error in failures.items()
            )
        )
