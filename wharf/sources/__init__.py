"""Warehouse tables: definitions, reads and writes by named partition."""
