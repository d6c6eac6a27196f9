"""Apply user-defined Python functions to DataFrames, for logic that column expressions cannot express.

Rows are sent to Python in Arrow batches. Each row is passed as a *record*: a named tuple, so that
both ``record.url`` and ``record[1]`` work, or the bare value for a single-column DataFrame. Structs
and arrays are also converted to tuples. Functions return records in the same form, matching a declared schema.
"""
