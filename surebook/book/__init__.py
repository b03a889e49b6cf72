"""Policy book reporting: movements between extracts, customer aggregates and model points."""
