"""Predefined queries over the input tables. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output accept an optional ``output_dir``, which defaults to a new directory under the cluster's
shared checkpoint directory.
"""

from importlib.resources import files

SUBJECT_ID = "folder_id AS subject_id"
STUDY_ID = "folder_id AS study_id"
TRIAL = "pair_no AS trial"


def sql_statements() -> dict[str, str]:
    """Return DuckDB SQL keyed by query name, for the queries whose results involve no rounding."""
    return {
        path.name.removesuffix(".sql"): path.read_text()
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }
