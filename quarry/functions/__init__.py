"""Column expressions: text decoding and tokenizing, log-line structuring,
event times, request paths and address canonical forms."""
