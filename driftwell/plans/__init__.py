"""Pipeline jobs that combine operators with their inputs, outputs and run metadata."""
