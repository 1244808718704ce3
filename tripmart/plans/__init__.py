"""End-to-end queries over a dataset directory, each a function of ``(spark, data_dir)``.

Plans that store tables write them to a new scratch directory and return the data read back. For a
persistent warehouse, call the jobs in ``tripmart.warehouse`` with your own directory.

If a plan can be expressed in SQL, ``sql/<plan>.sql`` holds an independent DuckDB implementation.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"
_SHARED_VIEWS = "shared_views"


def has_sql_definition(plan: str) -> bool:
    """Return whether the plan has a SQL definition.

    Plans with more than one valid result, such as samples, sketches and models, do not.
    """
    return (_SQL_DIR / f"{plan}.sql").is_file()


def get_sql_definition(plan: str) -> str:
    """Return the plan as one self-contained SQL statement over the dataset's tables."""
    views, body = (
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for name in (_SHARED_VIEWS, plan)
    )
    return f"{views}\nSELECT * FROM (\n{body})"
