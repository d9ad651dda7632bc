"""Sources and sinks: landed tables, page text, API logs, files, JDBC and warehouse writes."""
