"""Sources and sinks: datasets, text files, message topics, catalog tables and folders."""
