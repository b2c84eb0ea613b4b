"""Readers and writers: the message bus, export files, partitioned tables and record logs."""
