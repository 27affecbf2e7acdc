"""DataFrame -> DataFrame operators over dictionary entries."""
