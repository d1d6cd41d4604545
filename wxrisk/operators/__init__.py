"""DataFrame -> DataFrame transformations; compose them with ``DataFrame.transform``."""
