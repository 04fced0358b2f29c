"""Store sales pipeline: handles duplicates and corrections; reports revenue by store, loyalty tier and payment method."""
