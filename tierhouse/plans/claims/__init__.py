"""Healthcare claims: duplicate, outlier and late-filing detection, and fraud metrics per provider."""
