"""End-to-end compositions of the operators, and the named jobs built on them."""
