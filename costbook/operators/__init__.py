"""DataFrame -> DataFrame operators of the accounting model."""
