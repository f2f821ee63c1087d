"""Idempotent, resumable jobs that apply incremental deliveries to existing tables."""
