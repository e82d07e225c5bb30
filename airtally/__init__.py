"""Analytics on tagged live streams, their broadcasters and their videos, on Apache Spark."""

__version__ = "0.1.0"
