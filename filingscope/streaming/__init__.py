"""Structured Streaming versions of staging, alerting and the daily build."""
