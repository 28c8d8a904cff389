"""Query plans: each function reads the tables of one folder, composes the
operators and returns a lazy DataFrame. Writers of tables return what they
read back.

Beside the Python modules lie ``.sql`` files: for each query whose result
can be stated exactly, the same result written as plain SQL over the input
tables (registered as views under their own names). The test suite runs
them with DuckDB and compares."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of query ``name`` shipped beside the plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
