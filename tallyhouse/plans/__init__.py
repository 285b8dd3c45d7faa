"""Jobs that modify a warehouse or write files. Each job commits its tables atomically."""
