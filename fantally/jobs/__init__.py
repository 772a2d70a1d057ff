"""Command-line entry points; ``python -m fantally`` lists them."""
