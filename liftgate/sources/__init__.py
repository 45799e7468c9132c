"""Schema definitions, readers and job output tables."""
