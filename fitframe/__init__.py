"""Machine learning on large tables with Apache Spark: profile, split, preprocess, fit, tune, evaluate and export."""

__version__ = "0.2.0"
