"""DuckDB statements that state what some jobs return, for testing them.

Each ``oracles/<name>.sql`` file computes the result of the job of that
name over the same tables registered as views under their names.  A
statement may use another one as a subquery by writing ``{{other_name}}``
in its place; the other statement's comment lines are dropped.
"""

from __future__ import annotations

import re
from pathlib import Path

ORACLE_DIR = Path(__file__).with_name("oracles")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_queries() -> dict[str, str]:
    raw = {p.stem: p.read_text() for p in sorted(ORACLE_DIR.glob("*.sql"))}
    return {name: _INCLUDE.sub(lambda m: _body(raw[m.group(1)]), text) for name, text in raw.items()}
