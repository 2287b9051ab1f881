"""Report functions that transform stored requests or topic logs into result DataFrames."""
