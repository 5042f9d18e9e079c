"""DataFrame transformations. ``samples`` always refers to a DataFrame of sensor lines with the columns:

``folder_id, kind, file_name, line_no, x_axis, y_axis, z_axis`` (plus ``time_text`` where timestamps are needed).
Rows may be in any order and may contain duplicates.
"""
