"""costbook: multi-currency investment accounting on Spark.

Trade ledgers, end-of-day bars and chart payloads go in as DataFrames; cost basis
(FIFO, LIFO, weighted average), enriched ledgers, positions and valuation reports
come out as DataFrames. Every operator is a lazy DataFrame -> DataFrame function, so
Catalyst plans the whole job and nothing is collected to the driver.
"""

__version__ = "0.1.0"
