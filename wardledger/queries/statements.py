"""Reference SQL for each query's expected result, in the DuckDB dialect.

The statements in `sql/` share no code with the Spark queries and favor clarity over speed, so the
tests use them as an independent oracle. They reference the input tables by name. Comment
directives include other statements as CTEs, either unchanged or with one dependency overridden:

    -- uses: study_headers, numeric_values
    -- uses: restated = build_panel with upsert_reports for panel_input
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE_RE = re.compile(r"^-- uses: ([\w, ]+)$", re.MULTILINE)
_USES_OVERRIDE_DIRECTIVE_RE = re.compile(
    r"^-- uses: (\w+) = (\w+) with (\w+) for (\w+)$", re.MULTILINE
)


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Model fits and estimates do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str, **overrides: str) -> str:
    """Build a query's self-contained SQL. Each keyword replaces a CTE with another statement."""
    ctes = {
        cte_name: load_sql(replacement) for cte_name, replacement in overrides.items()
    }

    def add_cte(table: str) -> None:
        sql = (_SQL_DIR / f"{table}.sql").read_text(encoding="utf-8")
        for dependency in (
            ", ".join(_USES_DIRECTIVE_RE.findall(sql)).replace(",", " ").split()
        ):
            if dependency not in ctes:
                add_cte(dependency)
        for (
            alias,
            dependency,
            replacement,
            cte_name,
        ) in _USES_OVERRIDE_DIRECTIVE_RE.findall(sql):
            ctes[alias] = load_sql(dependency, **{cte_name: replacement})
        ctes[table] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql}\n)" for table, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
