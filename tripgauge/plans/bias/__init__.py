"""Jobs that build the bias tables, from ride pairs to each city's latest value."""
