"""Persistent tracking of a run's completed steps."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from barloom.sources import folders


@dataclass(frozen=True)
class Progress:
    """Track completed steps with marker files so that a restarted run resumes where it stopped.

    A run can fail after a step completes but before its marker is written, so steps must be idempotent.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def resume(
        cls, spark: SparkSession, out_dir: str, **run_params: object
    ) -> "Progress":
        """Resume the latest run in `out_dir` if its input and options match; otherwise start a new run."""
        digest = hashlib.sha256(
            json.dumps(run_params, sort_keys=True, default=str).encode()
        ).hexdigest()[:16]
        runs_dir = f"{out_dir}/progress/runs"
        latest_run = max(folders.list_names(spark, runs_dir), default="")
        run_name = (
            latest_run
            if latest_run.endswith(digest)
            else f"{folders.generate_folder_name()}-{digest}"
        )
        progress = cls(spark, f"{runs_dir}/{run_name}")
        progress.once("begun", lambda: None)
        return progress

    def is_done(self, step: str) -> bool:
        """Return whether the step completed in this or an earlier attempt of the run."""
        return folders.exists(self.spark, self._marker(step))

    def once(self, step: str, step_fn: Callable[[], object]) -> None:
        """Call `step_fn` and mark the step as complete, unless it has already completed."""
        if not self.is_done(step):
            step_fn()
            folders.publish_text(
                self.spark, self._marker(step), datetime.now(UTC).isoformat()
            )

    def _marker(self, step: str) -> str:
        return f"{self.folder}/{step}.done"
