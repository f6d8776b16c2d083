"""Column-level helpers: file names, HTML extraction, fingerprints and JSON kinds."""
