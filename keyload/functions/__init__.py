"""Column expressions: splitting lines, converting fields and hashing partition keys."""
