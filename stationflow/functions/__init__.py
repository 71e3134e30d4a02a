"""Column expressions shared by the operators: positions, calendar fields,
distances, ordering and money rounding. All but the ellipsoidal distance are
built-in Spark expressions, so they stay inside whole-stage code generation."""
