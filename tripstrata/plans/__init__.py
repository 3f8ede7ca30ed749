"""The daily pipeline: CSV to bronze, bronze to silver, validation between layers, and SQL queries on the result."""
