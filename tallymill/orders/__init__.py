"""Jobs on customers, orders and line items."""
