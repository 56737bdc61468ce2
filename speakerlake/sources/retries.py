"""Retry transient storage errors and fail on persistent ones."""

import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext


class StorageError(RuntimeError):
    """Storage retries were exhausted. This fails the task or job and is never a row-level error."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for storage requests, using exponential backoff with jitter.

    Jitter keeps tasks hit by the same failure from all retrying at once. If a task exhausts its
    attempts, Spark still reschedules it, up to `spark.task.maxFailures`.
    """

    attempts: int = 5
    first_wait_seconds: float = 0.1

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A request takes at least one attempt.")

    def attempt(
        self,
        func: Callable,
        *args: Any,
        is_final: Callable[[OSError], bool] | None = None,
    ) -> Any:
        """Call `func`, retrying on `OSError`. Errors matching `is_final` are re-raised at once."""
        for attempt_index in range(self.attempts):
            try:
                return func(*args)
            except OSError as error:
                if is_final and is_final(error):
                    raise
                if attempt_index + 1 == self.attempts:
                    message = f"{type(error).__name__}: {error}"
                    raise StorageError(
                        f"Storage failed {self.attempts} times: {message}"
                    ) from error
            time.sleep(
                random.uniform(0.5, 1) * self.first_wait_seconds * 2**attempt_index
            )


def retry_on_storage_errors(
    action: Callable[[], Any], retry_policy: RetryPolicy = RetryPolicy()
) -> Any:
    """Run idempotent Spark jobs, retrying on I/O errors from either Python or the JVM."""

    def run() -> Any:
        try:
            return action()
        except Py4JJavaError as error:
            cause = error.java_exception
            while cause is not None:
                if is_instance_of(SparkContext._gateway, cause, "java.io.IOException"):
                    raise OSError(cause.toString()) from error
                cause = cause.getCause()
            raise

    return retry_policy.attempt(run)
