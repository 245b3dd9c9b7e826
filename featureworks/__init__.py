"""featureworks: feature engineering, validation and modelling jobs on Spark.

Raw tables and event logs become one feature row per entity, then validated
models and scored outputs.  Every job is expressed with DataFrame, MLlib and
Structured Streaming APIs so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
