"""DataFrame operators: decoding, versioned state, rollups, analytics, monitoring and rules."""
