"""Bank customer 360: spending features, service notes, churn risk and segment KPIs."""
