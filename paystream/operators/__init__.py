"""DataFrame -> DataFrame steps. Each works on batch frames and, where noted, on streams."""
