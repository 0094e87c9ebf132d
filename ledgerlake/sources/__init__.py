"""Reading delivered feeds and stored tables, and publishing table snapshots."""
