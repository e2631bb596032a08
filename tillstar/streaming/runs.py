"""Folders for one streaming run: source, sinks and checkpoints side by side."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RunFolders:
    """Locations used by one streaming job, all under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def source(self) -> str:
        return self.path("source")

    @property
    def output(self) -> str:
        return self.path("output")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def late(self) -> str:
        return self.path("late")

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    @property
    def masters(self) -> str:
        return self.path("masters")
