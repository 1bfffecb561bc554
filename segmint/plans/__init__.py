"""Jobs that chain the operators, write results and name the runnable queries."""
