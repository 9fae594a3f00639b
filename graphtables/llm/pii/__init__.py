"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers."""
