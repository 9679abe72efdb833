"""Jobs that chain operators from input to written output. Each is safe to interrupt at any point and rerun."""
