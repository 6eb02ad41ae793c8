"""Feed tables, landing CSV files and table sinks."""
