"""Reference SQL (DuckDB dialect) stating what jobs return, used by the tests.

Each ``<job>.sql`` file in this folder describes the job of that name over the
data folder's tables, registered as views under their own names. Shared
common-table expressions live in ``fragments/`` and are spliced in where a
file says ``{{fragment}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_SLOT = re.compile(r"\{\{(\w+)\}\}")


def _fragment(name: str) -> str:
    return resources.files(__name__).joinpath("fragments", f"{name}.sql").read_text().strip()


def reference_sql() -> dict[str, str]:
    """Job name to complete SQL text for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            text = _SLOT.sub(lambda m: _fragment(m.group(1)), item.read_text())
            out[item.name[: -len(".sql")]] = text
    return dict(sorted(out.items()))
