"""Generic DataFrame operators, independent of the marketplace schema. All of them tolerate key skew."""
