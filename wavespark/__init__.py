"""wavespark: harmonise, clean, profile and model multi-year salary survey waves on Spark.

Every operator is a function from DataFrame to DataFrame (or to a small
metrics DataFrame); nothing collects table rows to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
