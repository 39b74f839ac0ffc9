"""Spark pipelines that load daily trending videos into a star-schema warehouse and analyse them."""

__version__ = "0.1.0"
