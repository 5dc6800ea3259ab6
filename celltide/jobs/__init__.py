"""Jobs that apply operators, validate the result, publish it to a `Lake` and return a summary report."""
