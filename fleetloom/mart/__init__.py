"""The daily vehicle mart: assignment history, enrichment, column definitions and storage."""
