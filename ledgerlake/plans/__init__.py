"""Jobs: compositions of operators that read input tables and produce result tables."""
