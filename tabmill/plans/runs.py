"""Resumable jobs that persist the output of each stage."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tabmill.concurrency import run_concurrently
from tabmill.sources.tables import FolderTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A single job run. With ``resume``, it reuses stage outputs that an earlier attempt wrote to ``tables``."""

    tables: FolderTables
    resume: bool = True
    retries: int = 1

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write the table ``name``, retrying on failure. When resuming, reuse it if already complete."""
        if self.resume and (recovered_df := self.tables.recover(name)) is not None:
            log.info("Stage %s is finished already.", name)
            return recovered_df
        for _ in range(self.retries):
            try:
                return self.tables.replace(name, build())
            except Exception:
                log.warning("Stage %s failed and is tried again.", name, exc_info=True)
        return self.tables.replace(name, build())

    def stages(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> list[DataFrame]:
        """Run independent stages concurrently."""
        return run_concurrently(
            self.tables.spark,
            [partial(self.stage, *stage) for stage in builders.items()],
        )
