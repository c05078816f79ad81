"""Load, clean and analyse very large email archives with Apache Spark."""

__version__ = "0.1.0"
