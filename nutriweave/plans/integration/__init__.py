"""Jobs that merge the flavonoid workbook into the food tables, with pre- and post-load checks."""
