"""Reference SQL kept beside the jobs it states.

Each ``<name>.sql`` file in this folder states what the job of the same name
returns, in plain SQL over the input tables registered as views under their
own names (``harvest``, ``daily_weather``, ...). ``{{other}}`` includes another
statement as a subquery, so dependent statements reuse the cleaning one.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``, with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "\n" + reference_sql(m.group(1)) + "\n", text)
