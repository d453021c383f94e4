"""Sources and sinks: tables, text and CSV files, topics, JDBC, keyed cell tables and file exports."""
