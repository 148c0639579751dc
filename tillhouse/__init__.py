"""PySpark retail data pipelines: bronze, silver and gold layers, sale entry, audits and reports."""

__version__ = "0.1.0"
