"""Reading delimited files and JDBC tables, and writing results to sinks."""
