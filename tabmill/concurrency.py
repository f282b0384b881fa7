"""Submit independent Spark jobs concurrently so the cluster does not sit idle between stages."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tabmill.settings import concurrent_jobs


def run_concurrently[Result](
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``tasks`` in a thread pool and return results in input order. A failure cancels tasks not yet started."""
    pool = ThreadPoolExecutor(max_workers=concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


class ResourceBudget:
    """A weighted semaphore for a resource shared by concurrent jobs, such as memory."""

    def __init__(self, total: int):
        self._total = total
        self._taken = 0
        self._returned = Condition()

    @contextmanager
    def reserve(self, amount: int) -> Iterator[None]:
        """Block until ``amount`` is available, then reserve it. A job that exceeds the total budget runs alone."""
        with self._returned:
            self._returned.wait_for(
                lambda: not self._taken or self._taken + amount <= self._total
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()
