"""Column-level rules: payload decoding, exact rounding, time text, JSON encoding."""
