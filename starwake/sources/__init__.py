"""Table definitions, and readers and writers for landing files and stored tables."""
