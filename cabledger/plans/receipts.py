"""Track the lineage of each clean table partition so that a refresh can detect stale months."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from cabledger.operators.rules import Rules
from cabledger.sources.warehouse import Warehouse


class CleaningMarkers:
    """Per-month marker files recording the cleaning rules and the raw and clean partition versions.

    Months with no clean trips also get a marker. A marker is invalidated by any change to the
    month in either table, or by an interrupted marker write.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = f"{warehouse.clean.meta_path}/cleaned_from"

    def stale_months(self, rules: Rules) -> list[str]:
        """Return the raw months with no marker matching these rules and the current versions."""
        raw = self._warehouse.raw.versions()
        clean = self._warehouse.clean.versions()
        expected = {
            month: _build_marker(rules, raw[month], clean.get(month)) for month in raw
        }
        return sorted(month for month in raw if self._read(month) != expected[month])

    def covers(self, month: str) -> bool:
        """Return whether a batch job has ever cleaned this month."""
        return self._warehouse.files.exists(self._path(month))

    def any(self) -> bool:
        """Return whether a batch job has ever cleaned any month."""
        return self._warehouse.files.count(self._folder) > 0

    @contextmanager
    def issued_for(self, months: Iterable[str] | None, rules: Rules) -> Iterator[None]:
        """Write markers for ``months`` (all months if None) after the block has cleaned them."""
        raw = self._warehouse.raw.versions()
        yield
        clean = self._warehouse.clean.versions()
        for month in raw | clean if months is None else months:
            self._write(month, _build_marker(rules, raw.get(month), clean.get(month)))

    @contextmanager
    def carried_over(self) -> Iterator[None]:
        """Preserve valid markers across a block that rewrites files without changing any rows."""
        raw, clean = self._warehouse.raw.versions(), self._warehouse.clean.versions()
        markers = {month: self._read(month) for month in raw}
        valid_months = [
            m for m in raw if markers[m].get("files") == [raw[m], clean.get(m)]
        ]
        yield
        raw, clean = self._warehouse.raw.versions(), self._warehouse.clean.versions()
        for month in valid_months:
            self._write(
                month, markers[month] | {"files": [raw[month], clean.get(month)]}
            )

    def adopt(self, months: Iterable[str]) -> None:
        """Mark these months as cleaned by a batch job, even if their lineage is unknown."""
        for month in months:
            self._warehouse.files.claim(self._path(month))

    def _read(self, month: str) -> dict:
        try:
            return json.loads(self._warehouse.files.read_text(self._path(month)))
        except (FileNotFoundError, json.JSONDecodeError):
            return {}

    def _write(self, month: str, marker: dict) -> None:
        self._warehouse.files.write_text(self._path(month), json.dumps(marker))

    def _path(self, month: str) -> str:
        return f"{self._folder}/month-{quote(month, safe='')}.json"


def _build_marker(
    rules: Rules, raw_version: str | None, clean_version: str | None
) -> dict:
    return {
        "rules": [rule.keeps for rule in rules],
        "files": [raw_version, clean_version],
    }
