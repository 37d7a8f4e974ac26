"""mercator: Spark-native reports over delivered international trade lines.

The package turns raw semicolon-delimited trade lines into typed tables,
data-quality findings and reports. Every job is a DataFrame plan built from
built-in Spark expressions, so Catalyst prunes, pushes down and aggregates
partially on the executors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
