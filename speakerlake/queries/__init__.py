"""Preconfigured queries for every job and report, each a function of `(spark, data_dir)`.

`data_dir` is an archive folder (see `sources.archive`). Queries that write output use a new folder
under `spark.checkpoint.dir` and return the stored data. Call the jobs in `plans` and `streaming`
directly to customize folders and parameters.

Queries that can be expressed in plain SQL have a `.sql` file of the same name next to them. It is
written in DuckDB's dialect and serves as the specification the query is tested against.
"""

import re
from pathlib import Path

SPECIFICATIONS = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

_USES_PATTERN = re.compile(r"^-- Uses: (.*)$", re.MULTILINE)


def load_specification(name: str) -> str:
    """Load the named SQL file as one statement, inlining its `-- Uses:` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = SPECIFICATIONS[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
