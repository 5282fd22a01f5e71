"""Atomic commits of multiple tables as a single run.

Each run writes to its own new folder and becomes current when a small commit marker is published last.
Readers therefore see a consistent set of tables from one run, even if a later run was interrupted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from helioframe.sources.folder import ManagedFolder


@dataclass(frozen=True)
class Run:
    """The path to a run's immutable tables and the `settings` used to produce them."""

    path: str
    settings: dict[str, Any]


class RunFolder:
    """Manages the runs of one job under `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = ManagedFolder(spark, path)

    @contextmanager
    def new_run(self, settings: dict[str, Any]) -> Iterator[Run]:
        """Yield a new run to write tables to. Commit it when the block exits, or delete it if the block raises."""
        name = self._folder.claim(f"run-{uuid.uuid4().hex}")
        marker_json = json.dumps({"run": name, "settings": settings})
        try:
            yield self._run(marker_json)
        except BaseException:
            self._folder.discard(name)
            raise
        self._folder.publish(
            f"finished-{self._latest_number() + 1}", marker_json.encode()
        )

    def has_finished_run(self) -> bool:
        return self._latest_number() > 0

    def current(self) -> Run:
        """Return the latest committed run."""
        if not (commit_no := self._latest_number()):
            raise FileNotFoundError(f"{self._folder.path} holds no finished run")
        return self._run(self._folder.read(f"finished-{commit_no}").decode())

    def superseded_folders(self) -> list[str]:
        """List all run folders except the current one. They can be deleted once no job is reading or writing them."""
        current = self.current().path
        return [
            path
            for name in self._folder.names("run-*")
            if (path := f"{self._folder.path}/{name}") != current
        ]

    def _latest_number(self) -> int:
        return max(
            (
                int(name.removeprefix("finished-"))
                for name in self._folder.names("finished-*")
            ),
            default=0,
        )

    def _run(self, marker_json: str) -> Run:
        marker = json.loads(marker_json)
        return Run(f"{self._folder.path}/{marker['run']}", marker["settings"])
