"""Reading and storing the finance tables.

* ``catalog`` -- typed, lazy loading of a folder of tables
* ``jdbc``    -- discovering and reading the tables of a database schema
* ``store``   -- the month-partitioned fact store and schema snapshots
"""

from ledgerspark.sources.catalog import TableCatalog, conform, list_table_paths, load_tables, source_scan

__all__ = ["TableCatalog", "conform", "list_table_paths", "load_tables", "source_scan"]
