"""Change data capture, archiving, reconciliation and sales analytics on PySpark."""

__version__ = "0.1.0"
