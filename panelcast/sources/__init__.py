"""Sources and sinks: input tables, stored result tables, workbooks and European CSV files."""
