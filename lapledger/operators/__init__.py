"""Domain-agnostic DataFrame operators that are resilient to data skew."""
