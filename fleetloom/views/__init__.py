"""SQL view metadata: file-based definitions, direct references and lineage."""
