"""Analytics for chatbot conversation and evaluation logs on Apache Spark."""

__version__ = "0.1.0"
