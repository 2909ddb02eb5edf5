"""Operators that prepare text for language-model training.

Each module holds one operator: functions from DataFrames to DataFrames (or
column builders), with general parameters.  ``queries`` applies them to the
tables of a data folder.  Nothing else in the library imports this package.
"""
