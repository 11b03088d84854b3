"""Reading the dispatch tables, and storing results."""
