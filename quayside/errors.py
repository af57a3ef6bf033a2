"""Exceptions for data and storage failures. The job can be retried once the cause is fixed."""


class JobFailed(RuntimeError):
    """A job did not complete. Its input is left in place for the next run."""


class LoadFailedError(JobFailed):
    """Some tables failed to load. The run's files and marker remain in the landing folder."""

    def __init__(self, run_id: str, tables: list[str]):
        super().__init__(f"Run {run_id} could not load: {', '.join(tables)}")
        self.run_id = run_id
        self.tables = tables


class BatchBlockedError(JobFailed):
    """A batch would delete too many rows. No table was modified and its files remain in landing."""

    def __init__(self, run_id: str, tables: list[str]):
        super().__init__(
            f"Run {run_id} would delete too many rows of: {', '.join(tables)}"
        )
        self.tables = tables


class UploadFailedError(JobFailed):
    """A file failed to upload. Both the file and the marker remain in the drop folder."""


class LeaseLost(JobFailed):
    """Another job acquired the lease after this job stopped renewing it."""


class BadMessage(JobFailed):
    """A stream in strict mode received an invalid payload."""


class TargetMismatchError(JobFailed, ValueError):
    """The target table or warehouse already exists but is incompatible with the job."""
