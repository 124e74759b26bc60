"""Sources and sinks: mail folders, stored mail tables and JSON reports."""
