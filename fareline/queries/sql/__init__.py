"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is named after its query and reads the tables of an extract as views. The definitions in
``_shared.sql`` are available to every statement. The SQL favors readability over performance.
"""

from importlib import resources


def load_sql_statements(package: str = __name__) -> dict[str, str]:
    """Return the complete statement for each SQL file in a package, keyed by file stem."""
    shared_sql = resources.files(__name__).joinpath("_shared.sql").read_text("utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(
            resources.files(package).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
