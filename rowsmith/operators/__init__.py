"""DataFrame operators: profiling, checks, cleaning, duplicates, sketches, changes."""
