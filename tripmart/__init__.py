"""A taxi trip warehouse and trip estimator on Apache Spark."""

__version__ = "0.1.0"
