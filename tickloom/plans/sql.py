"""DuckDB SQL equivalents of the queries with exact results, run against views named after the input datasets."""

from importlib import resources

from tickloom.plans import catalog


def load_statements() -> dict[str, str]:
    """Return a runnable statement for each query that has a SQL file, prefixed with the shared CTEs."""
    shared_ctes = (resources.files(__package__) / "cleaned_datasets.sql").read_text()
    sql_files = {
        name: resources.files(query.__module__) / f"{name}.sql"
        for name, query in catalog().items()
    }
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{file.read_text()})"
        for name, file in sql_files.items()
        if file.is_file()
    }
