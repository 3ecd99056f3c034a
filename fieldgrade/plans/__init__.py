"""End-to-end jobs chaining the operators."""
