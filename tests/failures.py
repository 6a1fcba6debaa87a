"""Fault injection helpers for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatch

import pytest

from watchtide.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_on_move(target_pattern: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` file moves to matching paths, crash on the next one, and assert that the block fails."""
    original_move, moved_targets = Folder.move, []

    def failing_move(folder: Folder, source: str, target: str) -> None:
        if fnmatch(folder.path(target), target_pattern):
            if len(moved_targets) == after:
                raise SimulatedCrash("planned crash")
            moved_targets.append(target)
        original_move(folder, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(Folder, "move", failing_move)
        yield


def simulate_process_restart(monkeypatch: pytest.MonkeyPatch) -> None:
    """Change the run ID so that existing files are treated as output of a previous run."""
    monkeypatch.setattr("watchtide.sources.files._RUN_ID", "later")
