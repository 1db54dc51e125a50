"""DataFrame -> DataFrame operators over the plantation tables."""
