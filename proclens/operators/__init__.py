"""DataFrame -> DataFrame operators over sample tables."""
