"""DataFrame operators: ingest, the star schema, deduplication, graphs, sketches and sampling."""
