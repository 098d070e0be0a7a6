"""DataFrame -> DataFrame operators. They work on batch frames and, unless noted, on streams."""
