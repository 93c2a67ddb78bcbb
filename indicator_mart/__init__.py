"""Load, audit and analyse country-level indicator statistics with PySpark."""

__version__ = "0.1.0"
