"""DataFrame -> DataFrame steps of the listing pipeline."""
