"""vitalcube: Spark-native analytics for labelled health-survey tables.

The package cleans raw survey extracts, loads and queries a star schema, computes
iceberg cubes, profiles columns, makes reproducible stratified splits, trains and
evaluates MLlib classifiers, tunes decision thresholds and scores intake forms with
a model plus rules.  Every operator takes and returns Spark DataFrames; the survey's
column names are supplied as presets in :mod:`vitalcube.presets`.
"""

__version__ = "0.1.0"
