"""Readers for landed tables, decoders for raw payloads, and idempotent sinks."""
