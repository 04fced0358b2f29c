"""Right to erasure: remove deleted customers' personal data while retaining their financial records."""
