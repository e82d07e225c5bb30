"""Crash-safe replacement of a directory or some of its subdirectories.

New data is first written in full under `_staging/`, followed by a manifest listing what it
replaces. The old directories then move to `_replaced/`, and the new directories or files move into
place. Each step renames the manifest, so the next run can resume an interrupted swap. Data is
written only once.

Data that existed before a process started is never deleted. For backups of data that the process
wrote itself, as a streaming job does on every batch, only the latest few per table are retained.
"""

import json
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice

from airtally.sources.files import Location

# Sentinel list of subdirectories that refers to the entire directory.
ALL_PARTITIONS = ("",)

_RETIRING = "retiring"
_PUBLISHING = "publishing"
_DONE = "done"

# Spark config key for how many backups of its own writes a process retains per table.
KEEP_SETTING = "spark.airtally.replaced.keep"
DEFAULT_KEEP = 3


@dataclass
class _LocalWriteState:
    """Tracks this process's writes to one target and the backups of those it has replaced."""

    write_ids: set[str] = field(default_factory=set)
    old_copies: deque[str] = field(default_factory=deque)

    def retire(self, backup: Location) -> None:
        if any(backup.write_ids()) and self.write_ids.issuperset(backup.write_ids()):
            self.old_copies.append(backup.path)
        while len(self.old_copies) > int(
            backup.spark.conf.get(KEEP_SETTING, str(DEFAULT_KEEP))
        ):
            Location(backup.spark, self.old_copies.popleft()).remove()


_local_write_states: dict[str, _LocalWriteState] = defaultdict(_LocalWriteState)


@dataclass(frozen=True)
class StagedSwap:
    """A replacement of `target` with new `content`, staged in the directory `folder`."""

    target: Location
    folder: Location

    @property
    def content(self) -> Location:
        return self.folder / "content"

    @property
    def retired(self) -> Location:
        return self.target.parent / "_replaced" / self.target.name / self.folder.name

    def commit(
        self,
        old_paths: Sequence[str] = ALL_PARTITIONS,
        new_paths: Sequence[str] = ALL_PARTITIONS,
    ) -> None:
        """Archive the target's `old_paths` and move in `new_paths` from the staged content."""
        write_state = _local_write_states[self.target.path]
        write_state.write_ids.update(islice(self.content.write_ids(), 1))
        if not self.target.exists():
            self.content.rename(self.target)
            return
        (self.folder / "draft").write_text(
            json.dumps({_RETIRING: old_paths, _PUBLISHING: new_paths})
        )
        (self.folder / "draft").rename(self.folder / _RETIRING)
        self.finish()
        write_state.retire(self.retired)

    def finish(self) -> None:
        """Complete any pending moves."""
        self._step(_RETIRING, _PUBLISHING, self.target, self.retired)
        self._step(_PUBLISHING, _DONE, self.content, self.target)

    def is_unfinished(self) -> bool:
        return bool({_RETIRING, _PUBLISHING} & set(self.folder.names()))

    def outdated(self) -> list[str]:
        """Return the subdirectories of the target that may still contain stale data."""
        return self._listed(_RETIRING)

    def _listed(self, step: str) -> list[str]:
        manifest = self.folder / step
        return json.loads(manifest.read_text())[step] if manifest.exists() else []

    def _step(
        self, step: str, next_step: str, source: Location, destination: Location
    ) -> None:
        if (self.folder / step).exists():
            for name in self._listed(step):
                if (source / name).exists():
                    (source / name).rename(destination / name)
            (self.folder / step).rename(self.folder / next_step)


def _get_staging_dir(target: Location) -> Location:
    return target.parent / "_staging" / target.name


def find_pending_swap(target: Location) -> StagedSwap | None:
    """Return the committed but unfinished swap for `target`, if any."""
    staging_dir = _get_staging_dir(target)
    swaps = (StagedSwap(target, staging_dir / name) for name in staging_dir.names())
    return next((swap for swap in swaps if swap.is_unfinished()), None)


def recover(target: Location) -> None:
    """Complete the swap of an interrupted run. Only the target's single writer may call this."""
    if swap := find_pending_swap(target):
        swap.finish()


@contextmanager
def staged(target: Location) -> Iterator[StagedSwap]:
    """Yield a new swap. The caller writes its content and commits it within the block."""
    recover(target)
    with _get_staging_dir(target).new_subfolder() as swap_dir:
        yield StagedSwap(target, swap_dir)
