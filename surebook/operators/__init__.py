"""Generic DataFrame operators with no insurance-specific logic."""
