"""Readers and writers for input tables, exported files, warehouse tables, text files and JDBC."""
