"""sunwind: solar and wind scoring of weather observations on Apache Spark.

The package is a library of DataFrame functions.  Each step of the weather
lake (landing listing, history archive, refined observations, gold scores,
live message stream, unified gold and the business analyses) is a function
that takes and returns Spark DataFrames, so batch and streaming jobs share
one definition of every rule.
"""

__version__ = "0.1.0"
