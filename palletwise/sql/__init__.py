"""Reference SQL (DuckDB dialect) stating what a query returns, used to test the Spark jobs.

Each `<query>.sql` file holds the final SELECT of one query; its first line
names the shared relations it reads (`-- needs: ...`), which are defined in
`_<relation>.sql` and composed in front as common table expressions. The raw
tables are expected as views under their own names.
"""

from __future__ import annotations

from importlib import resources

BASE_ORDER = ["flagged", "clean", "headers", "calendar", "sales", "deliveries_once", "perf", "latest_counts", "storage"]


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def compose(body: str) -> str:
    first = body.splitlines()[0] if body else ""
    needs = first.removeprefix("-- needs:").split() if first.startswith("-- needs:") else []
    closure: list[str] = []

    def add(rel: str) -> None:
        head = _text(f"_{rel}.sql").splitlines()[0]
        deps = head.removeprefix("-- needs:").split() if head.startswith("-- needs:") else []
        for d in deps:
            add(d)
        if rel not in closure:
            closure.append(rel)

    for rel in needs:
        add(rel)
    ordered = sorted(closure, key=BASE_ORDER.index)
    if not ordered:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{_text(f'_{rel}.sql')}\n)" for rel in ordered)
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """{query name: DuckDB SQL} for every query with a reference statement."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = compose(entry.read_text())
    return out
