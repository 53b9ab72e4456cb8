"""Column expressions: each takes and returns a Column and runs inside whole-stage codegen."""
