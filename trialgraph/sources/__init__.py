"""Sources and sinks: table folders, JSON dumps, XML documents, TSV files, JDBC."""
