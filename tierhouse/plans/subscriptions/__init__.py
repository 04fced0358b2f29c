"""Streaming service subscriptions: a continuously updated current-state table and recurring revenue by plan."""
