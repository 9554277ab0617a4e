"""Reading and writing: tables, delivery files, sinks and working folders."""
