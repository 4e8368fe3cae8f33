"""Column expressions: parsing, hashing, vectors and UTC time."""
