"""Column expressions: identifier quoting, type verdicts, AES-GCM encryption, small helpers."""
