"""Entry points for running jobs and reports on a folder of feed tables.

Every query takes a SparkSession and that folder, and returns a DataFrame. Queries that run a job create fresh
output folders under `spark.checkpoint.dir`, then read back and return the job's output.
"""

import re
from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Return DuckDB reference statements, keyed by name, for independently verifying query results.

    Each file in `sql/` contains one SELECT, which references feed tables and other SQL files by name.
    """
    folder = resources.files(__name__) / "sql"
    selects = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        dependencies = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", selects[name])
            if table in selects
        ]
        return list(
            dict.fromkeys(
                [cte for table in dependencies for cte in resolve_dependencies(table)]
                + [name]
            )
        )

    def build_statement(name: str) -> str:
        cte_definitions = ",\n".join(
            f"{cte} AS (\n{selects[cte]})" for cte in resolve_dependencies(name)
        )
        return f"WITH {cte_definitions}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(selects)}
