"""Independent DuckDB SQL reference implementations, used to validate the query results.

Each package keeps these in its ``sql`` directory, one file per query. They are written for clarity,
not for scale. A file may read the datasets and any dependencies declared on its first line, such as
``-- uses: clean_events, session_rollup``.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def load_statements(*roots: Path) -> dict[str, str]:
    """Load every ``.sql`` file under ``roots``, keyed by file stem, with its dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in root.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        header = _USES_PATTERN.match(sql_by_name[name])
        dependencies = (
            [cte for dep in header[1].split(", ") for cte in resolve_dependencies(dep)]
            if header
            else []
        )
        return list(dict.fromkeys([*dependencies, name]))

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
