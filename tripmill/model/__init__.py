"""The taxi data model: Silver and Gold tables defined as DataFrame transformations."""
