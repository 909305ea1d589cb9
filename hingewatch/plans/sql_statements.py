"""Plain-SQL statements of what the named queries return.

Each ``sql/<name>.sql`` file states one query's result over the raw tables,
registered as views under their own names, in portable SQL (it runs on
DuckDB). A first comment line ``-- uses: a, b`` names other statements the
file reads as if they were tables; they are supplied as common table
expressions. The statements serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "hingewatch.plans.sql"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first.removeprefix("-- uses:").split(",") if u.strip()]
    return []


def available() -> list[str]:
    """Names that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(_PACKAGE).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The complete statement for ``name`` with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _strip_comments(_read(name)).rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(_read(d)).rstrip(';')}\n)" for d in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()
