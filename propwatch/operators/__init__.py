"""DataFrame -> DataFrame transformations; each chains with ``df.transform``."""
