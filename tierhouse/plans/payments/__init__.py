"""Payment authorisation events: batch validation, current state, daily metrics and reconciliation."""
