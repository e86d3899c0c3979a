"""Jobs composed from the operators: warehouse loads, the analytical slice, reports and training."""
