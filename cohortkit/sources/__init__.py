"""I/O for input tables, delimited files, databases, parameterised SQL and job outputs."""
