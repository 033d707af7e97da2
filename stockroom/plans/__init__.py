"""Jobs composed from the operators, and the warehouse state they change."""
