"""Writers: topic publishing, the document index and its quarantine side table."""
