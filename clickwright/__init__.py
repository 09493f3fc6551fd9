"""clickwright: click-prediction models from ad-serving logs, built on Spark.

The package turns impression and click logs into a labelled example table,
numbers every categorical feature level into one vocabulary, trains one
logistic click model per creative, scores and evaluates the models, and
exports vocabulary, model and summary files.  Every step is a DataFrame
operation, so the same code runs on a laptop and on a large cluster.
"""

from clickwright.config import JobConfig

__all__ = ["JobConfig"]
