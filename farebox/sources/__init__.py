"""Readers and writers at the edges: files, JDBC, paged APIs and topics."""
