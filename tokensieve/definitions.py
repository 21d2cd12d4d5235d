"""Reference queries in DuckDB SQL that define the expected job output.

Each query is a ``.sql`` file in the ``sql`` folder next to its job. They favour clarity over speed, and the tests
compare job output against them. A ``-- uses: a, b`` directive makes other queries available as CTEs.
"""

import re
from pathlib import Path

from tokensieve.rules import STOP_WORDS

QUERIES = {
    "stop_words": f"SELECT unnest({list(STOP_WORDS)}) AS word\n",
    **{
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    },
}


def definition(name: str) -> str:
    """Build a self-contained query over the feeds and exported tables, assuming the job's default arguments."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        for dependencies in re.findall(
            r"^-- uses: (.+)$", QUERIES[query_name], re.MULTILINE
        ):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(query_name, QUERIES[query_name])

    add_cte(name)
    cte_sql = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
