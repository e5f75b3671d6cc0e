"""Loan-portfolio and exchange-rate analytics on Apache Spark.

Package layers, from lowest to highest:

- ``schemas``, ``session``, ``filesystem`` and ``scratch``: core utilities shared by all layers.
- ``functions``: column expressions for money, dates and raw text parsing.
- ``operators``: generic DataFrame operators that stay parallel under key skew.
- ``sources`` and ``sinks``: readers for landed files and tables, writers for tables and exports.
- ``plans`` and ``models``: business logic, implemented as DataFrame transformations.
- ``jobs`` and ``streaming``: restartable batch and streaming jobs that keep tables up to date.
- ``queries``: a catalog of named queries that run on a directory of tables.
"""

__version__ = "0.1.0"
