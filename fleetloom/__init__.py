"""A daily vehicle data mart, its reports and file-based SQL view management on Apache Spark."""

__version__ = "0.1.0"
