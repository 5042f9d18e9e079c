"""Key columns and identifier constants shared by all tables in the library.

A folder belongs to one subject or one study (``kind``). A recording is one file in it, covering one foot in one trial.
A series is one axis of a recording, and a pair is a left and a right recording of the same walk.
Key columns are never null.
"""

SUBJECT = "subject"
STUDY = "study"

AXIS_COLUMNS = {"X": "x_axis", "Y": "y_axis", "Z": "z_axis"}
AXES = tuple(AXIS_COLUMNS)
COHORTS = ("normal", "injury")
SIDES = {"left": "L", "right": "R"}

FOLDER_KEYS = ("folder_id", "kind")
RECORDING_KEYS = (*FOLDER_KEYS, "file_name")
SERIES_KEYS = (*RECORDING_KEYS, "axis")
PAIR_KEYS = (*FOLDER_KEYS, "pair_no", "left_file")
PAIR_AXIS_KEYS = (*PAIR_KEYS, "axis")
