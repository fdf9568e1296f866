"""Batch, streaming and predictive analytics for an online shop, built on PySpark.

``plans`` contains the predefined jobs. They are built from ``sources`` (table I/O), ``functions``
(column expressions), ``operators`` (DataFrame transformations), ``models`` (machine learning) and
``streaming``, all of which can be used independently.
"""

__version__ = "0.1.0"
