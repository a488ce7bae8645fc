"""Models trained on the report and the archive.

The topic modules take and return DataFrames; `queries` runs them over a directory of input tables.
"""
