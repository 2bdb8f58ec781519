"""Column expressions: money, identifiers, tiles and segment rules."""
