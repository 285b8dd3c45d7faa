"""I/O for landing folders, table snapshots, text files and the warehouse."""
