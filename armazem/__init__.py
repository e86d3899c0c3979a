"""armazem: a PySpark engine for a retail and finance star-schema warehouse.

It cleans source extracts into dimensions, loads facts with key lookups,
integrity checks and all-or-nothing type-1 merges, flattens the star into a
partitioned analytical slice, labels repurchases and trains, compares and
serves repurchase classifiers with Spark ML.
"""

__version__ = "0.1.0"
