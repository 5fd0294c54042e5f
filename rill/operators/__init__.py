"""DataFrame -> DataFrame building blocks: prefix scans, running aggregates,
watermarks, windows, word counts, parsing and change capture."""
