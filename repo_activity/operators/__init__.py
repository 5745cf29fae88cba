"""DataFrame operators: feed assembly, flattening, budgeting and analytics."""
