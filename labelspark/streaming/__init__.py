"""Structured Streaming jobs: flatten documents, keep image sizes, resolve names, ingest OCR."""
