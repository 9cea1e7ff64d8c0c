"""Readers, sinks and the stored tables that incremental jobs maintain."""
