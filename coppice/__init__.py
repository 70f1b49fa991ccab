"""Train, tune and compare ensemble models on Spark."""

__version__ = "0.1.0"
