"""Analytics on the stored report, the sensor archive and the historian feed.

The analysis modules take and return DataFrames; `queries` runs them against a directory of input tables.
"""
