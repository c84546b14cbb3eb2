"""Case-level feature engineering and model validation on Spark."""

__version__ = "0.1.0"
