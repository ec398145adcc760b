"""Jobs: each reads the tables below a root folder and returns its result."""
