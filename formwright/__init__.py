"""formwright: turn corpora of hand-kept spreadsheet order forms into sales-order lines with Spark.

Every operator is a function from DataFrames to DataFrames keyed by ``workbook_id``, so a
single job handles any number of forms with different layouts.  See ``README.md``.
"""

__version__ = "0.1.0"
