"""ledgerspark: finance reporting on Spark.

Budget variance, burn by business function, cash runway with delayed capital
expenditure, cloud and marketing breakdowns and KPI scorecards, computed over a
star schema of ledger, budget, cash, payroll, spend and KPI tables. Every
report is a function from DataFrames to a DataFrame built from built-in Spark
expressions, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- typed table loading, JDBC discovery, the month-partitioned store
* ``functions`` -- column expressions shared by the reports (months, money, status)
* ``operators`` -- the reports and the data-quality audits
* ``plans``     -- JSON documents, the month-end pack and ready-to-run jobs
* ``streaming`` -- incremental loading of new ledger files into the store
"""

from ledgerspark.schemas import FINANCE_TABLES, SCHEMAS
from ledgerspark.sources.catalog import TableCatalog, load_tables

__all__ = ["FINANCE_TABLES", "SCHEMAS", "TableCatalog", "load_tables"]
