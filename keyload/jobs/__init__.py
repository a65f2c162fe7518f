"""End-to-end batch jobs that read files, write tables and return once the result is committed."""
