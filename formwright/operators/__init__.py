"""DataFrame-to-DataFrame operators keyed by workbook_id."""
