"""Graph algorithms on the flight network between known airports. Each job iterates on DataFrames until convergence."""
