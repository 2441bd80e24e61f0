"""Player-risk analytics for betting sites, built on Apache Spark."""

__version__ = "0.1.0"
