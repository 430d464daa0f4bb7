"""Readers that turn raw inputs into event rows."""
