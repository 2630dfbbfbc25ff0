"""Reading and writing tables, CSV files and versioned outputs on any Hadoop file system."""
