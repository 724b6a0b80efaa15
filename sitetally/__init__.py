"""Search, traffic and keyword-rank analytics for many client sites, on PySpark."""

__version__ = "0.3.0"
