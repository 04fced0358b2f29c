"""Retail: store sales, orders, margins, fulfilment and inventory."""
