"""Reference DuckDB SQL implementations of the analyses, run on the same tables to verify results in tests.

Each file defines one relation. A first line such as `-- uses: a, b as c` declares the other files it reads as tables.
"""

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a relation, with all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, name, ctes)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, alias: str, ctes: dict[str, str]) -> None:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.partition("\n")[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            tokens = dependency.split()
            _collect_ctes(tokens[0], tokens[-1], ctes)
    ctes.setdefault(alias, sql)
