"""riskline: consumer-lending risk analytics on Spark.

Point-in-time credit features, default-probability models, approval decisions,
portfolio reports, drift and data-quality monitoring, forecasts and experiment
analysis, all expressed as DataFrame / Spark SQL / MLlib / Structured Streaming
jobs.
"""

__version__ = "0.1.0"
