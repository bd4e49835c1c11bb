"""Column expressions: timestamp text, decimals, month chunks, window keys, fingerprints."""
