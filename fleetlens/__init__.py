"""fleetlens: batch and streaming analytics over the telemetry and configuration
history of a fleet of Kubernetes clusters that serve LLMs.

Every job is a Spark DataFrame or Structured Streaming plan: operators take
DataFrames and return DataFrames, and Catalyst chooses the physical strategy.
"""

__version__ = "0.1.0"
