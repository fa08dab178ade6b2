"""Column functions: lenient text, number, date and time rules, and sphere distance."""
