"""DuckDB statements that state what some jobs return, as independent checks.

Each ``<job>.sql`` file beside this module is one statement over the raw
tables, registered as views under their table names. Statements may refer to
shared building blocks (``staged_repayments`` and the like) written as
``<name>.part.sql``; ``oracle_statements`` prefixes each statement with the
blocks it names, as a ``WITH`` clause.
"""

from __future__ import annotations

import re
from importlib import resources

_PART = ".part.sql"


def _texts() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name] = item.read_text().strip().rstrip(";")
    return out


def _with_parts(body: str, parts: dict[str, str]) -> str:
    used, order = set(), []

    def visit(text: str) -> None:
        for name, part in parts.items():
            if name not in used and re.search(rf"\b{name}\b", text):
                used.add(name)
                visit(part)
                order.append(name)

    visit(body)
    if not order:
        return body
    ctes = ",\n".join(f"{name} AS (\n{parts[name]}\n)" for name in order)
    own = re.match(r"\s*WITH\s+", body, re.IGNORECASE)
    if own:
        return f"WITH {ctes},\n{body[own.end():]}"
    return f"WITH {ctes}\n{body}"


def oracle_statements() -> dict[str, str]:
    """Job name to DuckDB statement."""
    texts = _texts()
    parts = {n[: -len(_PART)]: t for n, t in texts.items() if n.endswith(_PART)}
    return {n[:-4]: _with_parts(t, parts) for n, t in texts.items() if not n.endswith(_PART)}
