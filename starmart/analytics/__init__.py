"""Sales, fulfilment, inventory and customer analytics beyond the standard reports."""
