"""Readers and writers: the raw feed, warehouse tables, files and JDBC targets."""
