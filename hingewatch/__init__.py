"""Spark analytics for a fleet of connected garage doors and gates.

The package turns raw door commands and device health reports, landed from
files or from message topics, into a star schema (household and device
dimensions, an event fact and a device-day summary), checks its quality and
answers the fleet dashboard's questions. Every transform is a function from
DataFrames to a DataFrame, so batch jobs, streaming micro-batches and ad-hoc
SQL share one definition.
"""

__all__ = ["session", "schemas"]
