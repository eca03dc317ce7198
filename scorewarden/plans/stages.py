"""Pipeline stages that rerun only when their dependencies change.

After a stage runs, a state file in the output folder records the fingerprints of its settings, inputs and outputs.
The stage is up to date while those fingerprints match, which handles both restarts and parameter changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from scorewarden import __version__
from scorewarden.config import fingerprint
from scorewarden.errors import ContractError
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


@dataclass(frozen=True)
class Stage:
    """A pipeline step, with a callable that returns its settings and the names of its input and output artifacts.

    A name with an extension refers to a file; any other name refers to a table.
    """

    name: str
    action: Callable[[], object]
    settings: Callable[[], Any]
    reads: Sequence[str]
    writes: Sequence[str]

    def run(self, out: Location) -> None:
        self._run_and_record(out, self._basis(out))

    def update(self, out: Location) -> bool:
        """Run the stage unless it is up to date, and return whether it ran."""
        dependencies = self._basis(out)
        try:
            is_up_to_date = self._record_file(
                out
            ).read_json() == dependencies | self._outputs(out)
        except ContractError:
            is_up_to_date = False
        if not is_up_to_date:
            self._run_and_record(out, dependencies)
        return not is_up_to_date

    def _run_and_record(self, out: Location, dependencies: dict) -> None:
        self.action()
        self._record_file(out).write_json(dependencies | self._outputs(out))

    def _basis(self, out: Location) -> dict:
        inputs = {name: _get_artifact_state(out, name) for name in self.reads}
        return {
            "library": __version__,
            "parameters": fingerprint(self.settings()),
            "inputs": inputs,
        }

    def _outputs(self, out: Location) -> dict:
        return {
            "outputs": {name: _get_artifact_state(out, name) for name in self.writes}
        }

    def _record_file(self, out: Location) -> Location:
        return out / f"_stages/{self.name}.json"


def _get_artifact_state(out: Location, name: str) -> str:
    """Fingerprint a file's text, or a table's commit and size. The size is included to detect missing data files."""
    location = out / name
    if "." in name:
        return fingerprint(location.read_text())
    commit = Table(location).current()
    return fingerprint([commit, [(location / write).size() for write in commit.writes]])
