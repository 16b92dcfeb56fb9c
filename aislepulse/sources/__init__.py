"""Event sources: CSV exports, the message topic and table extracts."""
