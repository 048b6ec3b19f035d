"""Climate reports and temperature forecasts for a weather-station network, on Apache Spark."""

__version__ = "0.1.0"
