"""runup: a Spark-native catalogue of historical tsunami events.

The library ingests delivered catalogue files (CSV text stored one line per
row), cleans and validates them, keeps a relational model of linked event,
tsunami and damage tables, and answers reports over that model.  Every job is a
function from DataFrames to DataFrames planned by Catalyst; I/O sits at the
edges in :mod:`runup.sources`.
"""

__version__ = "0.1.0"
