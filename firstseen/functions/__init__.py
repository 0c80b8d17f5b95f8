"""Column expressions: lenient JSON decoding, key-path lookup, leaf rendering, line protocol."""
