"""Sources and sinks: Parquet tables, CSV, JSON Lines and spreadsheet workbooks."""
