"""Sources and sinks: workbook files in, report workbooks out."""
