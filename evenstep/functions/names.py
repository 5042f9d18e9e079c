"""Parse recording metadata from sensor file names."""

from pyspark.sql import DataFrame

from evenstep.columns import STUDY

# File names encode the side, the cohort (study folders only) and the trial number.
SUBJECT_FILE_PATTERN = r"\A[LR]_sensor_[0-9]{1,9}\.csv\z"
STUDY_FILE_PATTERN = r"\A[LR]_sensor_(normal|injury)_[0-9]{1,9}\.csv\z"

IS_VALID_FILE_NAME = f"if(kind = '{STUDY}', file_name RLIKE r'{STUDY_FILE_PATTERN}', file_name RLIKE r'{SUBJECT_FILE_PATTERN}')"


def with_name_parts(df: DataFrame) -> DataFrame:
    """Add ``side``, ``cohort`` and ``trial``. All are null for invalid names; ``cohort`` is null for subject files."""
    return df.selectExpr(
        "*",
        f"if({IS_VALID_FILE_NAME}, substr(file_name, 1, 1), NULL) AS side",
        f"if({IS_VALID_FILE_NAME} AND kind = '{STUDY}', split_part(file_name, '_', 3), NULL) AS cohort",
        f"if({IS_VALID_FILE_NAME}, try_cast(regexp_substr(file_name, '[0-9]+') AS int), NULL) AS trial",
    )
