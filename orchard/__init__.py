"""orchard: a Spark-native feature log, training and batch-scoring engine.

Raw customer records are imputed and encoded into indicator columns, appended to a
versioned, hour-partitioned feature log, read back as current or point-in-time
snapshots that honour tombstones, joined to lists of ids to score, used to train a
random-forest classifier, evaluated, gated for promotion and used to score at scale.
Every step is a Spark DataFrame, Spark SQL or MLlib plan.
"""

__version__ = "0.1.0"
