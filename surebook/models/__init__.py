"""Statistical models of the policy book: lapse prediction, factor tables and clustered model points."""
